-- The relative difference of solver b at each point of solver a.
SELECT config_id, flavor, z, k, (other_pk - pk) / pk AS d
FROM overlaid_points
WHERE other_solver = 'b' AND other_flavor = flavor
