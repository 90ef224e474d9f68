-- hourly_pickup_shares_named: DuckDB statement over the raw tables registered as views.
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
), zones AS (
  SELECT TRY_CAST(LocationID AS BIGINT) AS LocationID,
         coalesce(Borough, 'null') || ' - ' || coalesce(Zone, 'null') AS label
  FROM taxi_zones WHERE regexp_full_match(LocationID, '[0-9]+')
)
SELECT s.hour, s.PULocationID, z.label, s.zone_trips AS trips, s.share
FROM zone_shares s LEFT JOIN zones z ON z.LocationID = s.PULocationID
