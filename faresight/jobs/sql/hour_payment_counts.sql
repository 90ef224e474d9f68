-- hour_payment_counts: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), hourly_input AS (
  SELECT tpep_pickup_datetime, PULocationID, tip_amount, payment_type,
         date_trunc('hour', tpep_pickup_datetime) AS hour
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND payment_type BETWEEN 1 AND 6 AND PULocationID BETWEEN 1 AND 265 AND tip_amount IS NOT NULL
)
SELECT hour, payment_type, count(*) AS trips FROM hourly_input GROUP BY hour, payment_type
