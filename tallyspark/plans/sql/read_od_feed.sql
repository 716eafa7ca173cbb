-- OD rows the rollup can use, unchanged.
SELECT * FROM od_feed WHERE Category IS NOT NULL AND StartTime IS NOT NULL AND "Count" IS NOT NULL
