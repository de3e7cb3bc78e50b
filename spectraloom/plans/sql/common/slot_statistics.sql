-- The mean and population deviation of every input and output over the train examples.
SELECT kind, side, slot_idx, count(*) AS n_examples, avg(x) AS mean_value,
    if(min(x) = max(x), 0, stddev_pop(x)) AS std_value
FROM example_slots
WHERE split = 'train'
GROUP BY ALL
