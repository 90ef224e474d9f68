-- day_zone_stats: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), destination_input AS (
  SELECT tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count, DOLocationID, fare_amount,
         CAST(tpep_dropoff_datetime AS DATE) AS day
  FROM trips
  WHERE tpep_dropoff_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND passenger_count IS NOT NULL AND DOLocationID IS NOT NULL AND fare_amount IS NOT NULL
), day_stats AS (
  SELECT day, DOLocationID, count(*) AS trips, avg(passenger_count) AS avg_passengers,
         avg(fare_amount) AS avg_fare, stddev_pop(fare_amount) AS stddev_pop_fare,
         stddev_samp(fare_amount) AS stddev_samp_fare
  FROM destination_input GROUP BY day, DOLocationID
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY trips DESC, DOLocationID) AS INTEGER) AS rank
  FROM day_stats
)
SELECT day, DOLocationID, trips, avg_passengers, avg_fare, stddev_pop_fare, stddev_samp_fare FROM day_stats
