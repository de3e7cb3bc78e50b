-- One row per design sample and parameter, with the parameter's range.
SELECT sample_id, param, x, lo, hi, coalesce(x BETWEEN lo AND hi, false) AS inside
FROM design_samples UNPIVOT INCLUDE NULLS (x FOR param IN (omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z))
JOIN param_space USING (param)
