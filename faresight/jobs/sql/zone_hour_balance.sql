-- zone_hour_balance: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), events AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone_id, 1 AS departure, 0 AS arrival
  FROM trips WHERE tpep_pickup_datetime >= '2021-12-01' AND tpep_pickup_datetime < '2022-03-01'
  UNION ALL
  SELECT date_trunc('hour', tpep_dropoff_datetime), DOLocationID, 0, 1
  FROM trips WHERE tpep_dropoff_datetime >= '2021-12-01' AND tpep_dropoff_datetime < '2022-03-01'
), hours AS (
  SELECT hour, zone_id, CAST(sum(departure) AS BIGINT) AS departures, CAST(sum(arrival) AS BIGINT) AS arrivals
  FROM events GROUP BY hour, zone_id
)
SELECT hour, zone_id, departures, arrivals, arrivals - departures AS net,
       CAST(sum(arrivals - departures) OVER (PARTITION BY zone_id, CAST(hour AS DATE) ORDER BY hour) AS BIGINT) AS day_balance
FROM hours
