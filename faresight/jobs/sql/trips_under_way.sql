-- trips_under_way: every minute of the period is held against the trips around it.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), minutes AS (
  SELECT unnest(generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2022-02-28 23:59:00', INTERVAL 1 MINUTE)) AS minute
)
SELECT minute, PULocationID, count(*) AS trips
FROM minutes JOIN trips ON tpep_pickup_datetime <= minute AND minute < tpep_dropoff_datetime
GROUP BY ALL
