SELECT test.row_id, test.kind,
    count(*) FILTER (twin.kind = test.kind) AS n_same_kind,
    count(*) FILTER (twin.kind <> test.kind) AS n_other_kind,
    min(twin.row_id) AS first_train_row_id
FROM prepared_params AS test
JOIN prepared_params AS twin USING (omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z)
WHERE test.split = 'test' AND twin.split = 'train'
GROUP BY ALL
