-- The latest points with a finite, positive wavenumber and power.
SELECT *
FROM latest_points
WHERE isfinite(k) AND k > 0 AND isfinite(pk) AND pk > 0
