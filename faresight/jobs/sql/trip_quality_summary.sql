-- trip_quality_summary: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT 'yellow_2021_12' AS source_table, * FROM yellow_2021_12
  UNION ALL BY NAME SELECT 'yellow_2022_01' AS source_table, * FROM yellow_2022_01
  UNION ALL BY NAME SELECT 'yellow_2022_02' AS source_table, * FROM yellow_2022_02
), t AS (
  SELECT *, CASE source_table WHEN 'yellow_2021_12' THEN TIMESTAMP '2021-12-01'
                          WHEN 'yellow_2022_01' THEN TIMESTAMP '2022-01-01'
                          WHEN 'yellow_2022_02' THEN TIMESTAMP '2022-02-01' END AS month_start,
       CASE source_table WHEN 'yellow_2021_12' THEN TIMESTAMP '2022-01-01'
                          WHEN 'yellow_2022_01' THEN TIMESTAMP '2022-02-01'
                          WHEN 'yellow_2022_02' THEN TIMESTAMP '2022-03-01' END AS month_end FROM trips
), g AS (
  SELECT source_table, month_start, month_end, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, count(*) AS copies
  FROM t GROUP BY ALL
)
SELECT source_table,
       sum(copies) AS rows,
       sum(copies) - count(*) AS repeated_rows,
       coalesce(sum(copies) FILTER (WHERE tpep_pickup_datetime < month_start OR tpep_pickup_datetime >= month_end), 0) AS pickup_outside_month,
       coalesce(sum(copies) FILTER (WHERE NOT (tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00')), 0) AS pickup_outside_period,
       coalesce(sum(copies) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime), 0) AS dropoff_before_pickup,
       coalesce(sum(copies) FILTER (WHERE payment_type = 0), 0) AS payment_zero,
       coalesce(sum(copies) FILTER (WHERE passenger_count IS NULL), 0) AS null_passengers,
       coalesce(sum(copies) FILTER (WHERE tip_amount IS NULL), 0) AS null_tip,
       coalesce(sum(copies) FILTER (WHERE total_amount IS NULL), 0) AS null_total,
       coalesce(sum(copies) FILTER (WHERE total_amount < 0), 0) AS negative_total,
       coalesce(sum(copies) FILTER (WHERE total_amount - tolls_amount = 0), 0) AS zero_divisor
FROM g GROUP BY source_table
