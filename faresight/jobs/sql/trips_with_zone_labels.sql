-- trips_with_zone_labels: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), zones AS (
  SELECT TRY_CAST(LocationID AS BIGINT) AS LocationID,
         coalesce(Borough, 'null') || ' - ' || coalesce(Zone, 'null') AS label
  FROM taxi_zones WHERE regexp_full_match(LocationID, '[0-9]+')
)
SELECT t.VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       pu.label AS pickup_label, dz.label AS dropoff_label
FROM trips t
LEFT JOIN zones pu ON pu.LocationID = t.PULocationID
LEFT JOIN zones dz ON dz.LocationID = t.DOLocationID
