SELECT row_id, kind, split,
    list(scaled ORDER BY slot_idx) FILTER (side = 'input') AS inputs,
    list(scaled ORDER BY slot_idx) FILTER (side = 'output') AS targets
FROM (
    SELECT *, (x - mean_value) / if(std_value = 0, 1, std_value) AS scaled
    FROM example_slots
    JOIN slot_statistics USING (kind, side, slot_idx)
)
GROUP BY ALL
