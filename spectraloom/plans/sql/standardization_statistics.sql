SELECT kind, side, slot_idx, n_examples, mean_value, std_value
FROM slot_statistics
