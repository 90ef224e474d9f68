-- monthly_tip_ratio: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), tip_input AS (
  SELECT tpep_dropoff_datetime, tip_amount, tolls_amount, total_amount, payment_type,
         total_amount - tolls_amount AS d
  FROM trips
  WHERE tpep_dropoff_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND payment_type = 1
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
)
SELECT CAST(year(tpep_dropoff_datetime) AS INTEGER) AS year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS month,
       count(*) AS trips,
       avg(CASE WHEN d <> 0 THEN tip_amount / d
            WHEN tip_amount = 0 THEN 0.0
            WHEN tip_amount > 0 THEN 'Infinity'::DOUBLE
            ELSE '-Infinity'::DOUBLE END) AS avg_ratio_core,
       avg(CASE WHEN d <> 0 THEN tip_amount / d END) AS avg_ratio_sql,
       count(*) FILTER (WHERE d = 0) AS zero_divisor_trips
FROM tip_input
GROUP BY 1, 2
