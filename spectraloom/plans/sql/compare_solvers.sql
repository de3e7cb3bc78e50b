SELECT config_id, z, point_idx, k,
    max(other_pk) FILTER (other_solver = 'a' AND other_flavor = 'linear') AS a_linear,
    max(pk) AS a_nonlinear,
    max(other_pk) FILTER (other_solver = 'b' AND other_flavor = 'linear') AS b_linear,
    max(other_pk) FILTER (other_solver = 'b' AND other_flavor = 'nonlinear') AS b_nonlinear,
    (b_nonlinear - a_nonlinear) / a_nonlinear AS rel_diff
FROM overlaid_points
WHERE flavor = 'nonlinear'
GROUP BY config_id, z, point_idx, k
