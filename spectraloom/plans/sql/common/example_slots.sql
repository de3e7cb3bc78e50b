-- One row per example and model input or output.
SELECT row_id, kind, split, 'input' AS side, unnest(range(8))::INT AS slot_idx,
    unnest([z, h, eta_0, c_min, omega_b, n_s, ln10_10_a_s, omega_cdm]) AS x
FROM examples
UNION ALL
SELECT row_id, kind, split, 'output', mode_idx, log_value
FROM example_values
