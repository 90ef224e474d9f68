-- daily_kv_records: DuckDB statement over the raw tables registered as views.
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
), zones AS (
  SELECT TRY_CAST(LocationID AS BIGINT) AS LocationID,
         coalesce(Borough, 'null') || ' - ' || coalesce(Zone, 'null') AS label
  FROM taxi_zones WHERE regexp_full_match(LocationID, '[0-9]+')
), top AS (
  SELECT r.*, z.label FROM ranked r LEFT JOIN zones z ON z.LocationID = r.DOLocationID WHERE r.rank <= 5
)
SELECT strftime(day, '%Y-%m-%d') AS hash_key, 'day' AS field, strftime(day, '%Y-%m-%d') AS value FROM (SELECT DISTINCT day FROM top)
UNION ALL SELECT strftime(day, '%Y-%m-%d'), 'location' || rank, label FROM top WHERE label IS NOT NULL
UNION ALL SELECT strftime(day, '%Y-%m-%d'), 'trips' || rank, CAST(trips AS VARCHAR) FROM top WHERE CAST(trips AS VARCHAR) IS NOT NULL
UNION ALL SELECT strftime(day, '%Y-%m-%d'), 'meanPassengers' || rank, rtrim(rtrim(printf('%.4f', avg_passengers), '0'), '.') FROM top WHERE rtrim(rtrim(printf('%.4f', avg_passengers), '0'), '.') IS NOT NULL
UNION ALL SELECT strftime(day, '%Y-%m-%d'), 'meanFareAmount' || rank, rtrim(rtrim(printf('%.4f', avg_fare), '0'), '.') FROM top WHERE rtrim(rtrim(printf('%.4f', avg_fare), '0'), '.') IS NOT NULL
UNION ALL SELECT strftime(day, '%Y-%m-%d'), 'stdDevFareAmount' || rank, rtrim(rtrim(printf('%.4f', stddev_pop_fare), '0'), '.') FROM top WHERE rtrim(rtrim(printf('%.4f', stddev_pop_fare), '0'), '.') IS NOT NULL
