-- hourly_joined_long: DuckDB statement over the raw tables registered as views.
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
), zone_counts AS (
  SELECT hour, PULocationID, count(*) AS trips FROM hourly_input GROUP BY hour, PULocationID
), zone_shares AS (
  SELECT hour, PULocationID, trips AS zone_trips, sum(trips) OVER (PARTITION BY hour) AS hour_trips,
         trips / sum(trips) OVER (PARTITION BY hour) AS share
  FROM zone_counts
), payment_counts AS (
  SELECT hour, payment_type, count(*) AS trips FROM hourly_input GROUP BY hour, payment_type
), payment_mode AS (
  SELECT hour, payment_type, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY trips DESC, payment_type) AS rn FROM payment_counts
  ) WHERE rn = 1
), tips AS (
  SELECT hour, avg(tip_amount) AS avg_tip, stddev_pop(tip_amount) AS stddev_pop_tip FROM hourly_input GROUP BY hour
)
SELECT s.hour, s.PULocationID, s.zone_trips, s.hour_trips, s.share, t.avg_tip, t.stddev_pop_tip, p.payment_type
FROM zone_shares s JOIN tips t ON t.hour = s.hour JOIN payment_mode p ON p.hour = s.hour
