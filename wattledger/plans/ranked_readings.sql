-- Every reading, with the sum of its counted values and a key that orders its values with nulls lowest.
-- uses: listed_readings
SELECT *,
       list_sum(list_filter(vals, lambda kwh: kwh BETWEEN 0 AND 100)) AS counted_kwh,
       list_transform(vals, lambda kwh: (kwh IS NOT NULL, kwh)) AS sort_key
FROM listed_readings
