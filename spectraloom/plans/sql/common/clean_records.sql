-- The records with finite numbers and a positive spectrum.
SELECT * EXCLUDE (numbers)
FROM records
WHERE list_bool_and(list_transform(numbers, lambda x: isfinite(x))) AND list_min(spectrum) > 0
