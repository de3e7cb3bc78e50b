WITH points AS (
    SELECT k,
        max(other_pk) FILTER (other_solver = 'b' AND other_flavor = 'nonlinear') / max(pk) AS nonlinear_ratio,
        max(other_pk) FILTER (other_solver = 'b' AND other_flavor = 'linear')
            / max(other_pk) FILTER (other_solver = 'a' AND other_flavor = 'linear') AS linear_ratio
    FROM overlaid_points
    WHERE flavor = 'nonlinear'
    GROUP BY config_id, z, point_idx, k
    HAVING count(*) = 4
)
SELECT floor(log10(k))::INT AS k_decade,
    count(*) AS n_points,
    sqrt(avg((nonlinear_ratio - 1) ^ 2)) AS rms_nonlinear_diff,
    sqrt(avg((linear_ratio - 1) ^ 2)) AS rms_linear_diff,
    sqrt(avg((nonlinear_ratio / linear_ratio - 1) ^ 2)) AS rms_boost_diff
FROM points
GROUP BY ALL
