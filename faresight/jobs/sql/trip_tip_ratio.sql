-- trip_tip_ratio: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), t AS (
  SELECT tip_amount, tolls_amount, total_amount, total_amount - tolls_amount AS d FROM trips
  WHERE tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
)
SELECT tip_amount, tolls_amount, total_amount,
       CASE WHEN d <> 0 THEN tip_amount / d
            WHEN tip_amount = 0 THEN 0.0
            WHEN tip_amount > 0 THEN 'Infinity'::DOUBLE
            ELSE '-Infinity'::DOUBLE END AS ratio_core,
       CASE WHEN d <> 0 THEN tip_amount / d END AS ratio_sql
FROM t
