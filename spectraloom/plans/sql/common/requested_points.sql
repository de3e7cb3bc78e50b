-- The points that the configs with a valid grid ask for.
SELECT *, kh_min * (kh_max / kh_min) ^ (point_idx / (n_points - 1)) AS kh, kh * h AS k
FROM (
    SELECT *, unnest(range(n_points))::INT AS point_idx
    FROM requested_curves
    WHERE isfinite(h) AND h > 0 AND 0 < kh_min AND kh_min < kh_max AND isfinite(kh_max) AND n_points >= 2
)
