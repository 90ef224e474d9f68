-- daily_destinations_wide: DuckDB statement over the raw tables registered as views.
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
SELECT day,
       max(CASE WHEN rank = 1 THEN DOLocationID END) AS location_id1,
       max(CASE WHEN rank = 2 THEN DOLocationID END) AS location_id2,
       max(CASE WHEN rank = 3 THEN DOLocationID END) AS location_id3,
       max(CASE WHEN rank = 4 THEN DOLocationID END) AS location_id4,
       max(CASE WHEN rank = 5 THEN DOLocationID END) AS location_id5,
       max(CASE WHEN rank = 1 THEN trips END) AS trips1,
       max(CASE WHEN rank = 2 THEN trips END) AS trips2,
       max(CASE WHEN rank = 3 THEN trips END) AS trips3,
       max(CASE WHEN rank = 4 THEN trips END) AS trips4,
       max(CASE WHEN rank = 5 THEN trips END) AS trips5,
       max(CASE WHEN rank = 1 THEN avg_passengers END) AS mean_passengers1,
       max(CASE WHEN rank = 2 THEN avg_passengers END) AS mean_passengers2,
       max(CASE WHEN rank = 3 THEN avg_passengers END) AS mean_passengers3,
       max(CASE WHEN rank = 4 THEN avg_passengers END) AS mean_passengers4,
       max(CASE WHEN rank = 5 THEN avg_passengers END) AS mean_passengers5,
       max(CASE WHEN rank = 1 THEN avg_fare END) AS mean_fare1,
       max(CASE WHEN rank = 2 THEN avg_fare END) AS mean_fare2,
       max(CASE WHEN rank = 3 THEN avg_fare END) AS mean_fare3,
       max(CASE WHEN rank = 4 THEN avg_fare END) AS mean_fare4,
       max(CASE WHEN rank = 5 THEN avg_fare END) AS mean_fare5,
       max(CASE WHEN rank = 1 THEN stddev_pop_fare END) AS stddev_fare1,
       max(CASE WHEN rank = 2 THEN stddev_pop_fare END) AS stddev_fare2,
       max(CASE WHEN rank = 3 THEN stddev_pop_fare END) AS stddev_fare3,
       max(CASE WHEN rank = 4 THEN stddev_pop_fare END) AS stddev_fare4,
       max(CASE WHEN rank = 5 THEN stddev_pop_fare END) AS stddev_fare5
FROM ranked WHERE rank <= 5
GROUP BY day
