-- Gate rows the rollup can use, unchanged.
SELECT * FROM gate_crossings WHERE category IS NOT NULL AND trajectory_start_time IS NOT NULL
