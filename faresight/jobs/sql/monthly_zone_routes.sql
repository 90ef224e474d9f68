-- monthly_zone_routes: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), zones AS (
  SELECT LocationID, coalesce(Borough, 'null') || ' - ' || coalesce(Zone, 'null') AS label
  FROM taxi_zones WHERE regexp_full_match(LocationID, '[0-9]+')
), routes AS (
  SELECT CAST(year(tpep_dropoff_datetime) AS INT) AS year, CAST(month(tpep_dropoff_datetime) AS INT) AS month,
         PULocationID, DOLocationID, count(*) AS trips,
         median(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0) AS median_minutes,
         median(trip_distance) AS median_miles, median(fare_amount) AS median_fare
  FROM trips WHERE tpep_dropoff_datetime >= '2021-12-01' AND tpep_dropoff_datetime < '2022-03-01'
  GROUP BY ALL
)
SELECT year, month, PULocationID, DOLocationID, p.label AS pickup_label, d.label AS dropoff_label, trips,
       median_minutes, median_miles, median_fare
FROM routes
LEFT JOIN zones p ON p.LocationID = CAST(PULocationID AS VARCHAR)
LEFT JOIN zones d ON d.LocationID = CAST(DOLocationID AS VARCHAR)
