WITH points AS (
    SELECT row_id, kind, split, unnest(range(420)) AS mode_idx, unnest(log_values) AS y
    FROM prepared_spectra
    WHERE len(log_values) = 420 AND len(list_filter(log_values, lambda x: isfinite(x))) = 420
), kinks AS (
    SELECT *, y - lag(y) OVER curve - (lead(y) OVER curve - lag(y) OVER curve)
        * ln(k / lag(k) OVER curve) / ln(lead(k) OVER curve / lag(k) OVER curve) AS kink
    FROM points
    JOIN k_modes USING (mode_idx)
    WINDOW curve AS (PARTITION BY row_id ORDER BY mode_idx)
    QUALIFY abs(kink) > log10(1.0005)
)
SELECT here.row_id, here.kind, here.split, count(*)::INT AS n_zigzags, min(here.mode_idx)::INT AS first_mode_idx,
    max(abs(here.kink)) AS max_kink, min(here.k) AS first_k
FROM kinks AS here
JOIN kinks AS below ON below.row_id = here.row_id AND below.mode_idx = here.mode_idx - 1
JOIN kinks AS above ON above.row_id = here.row_id AND above.mode_idx = here.mode_idx + 1
WHERE below.kink * here.kink < 0 AND above.kink * here.kink < 0
GROUP BY ALL
