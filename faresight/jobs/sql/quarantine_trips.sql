-- quarantine_trips: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT 'yellow_2021_12' AS source_table, * FROM yellow_2021_12
  UNION ALL BY NAME SELECT 'yellow_2022_01' AS source_table, * FROM yellow_2022_01
  UNION ALL BY NAME SELECT 'yellow_2022_02' AS source_table, * FROM yellow_2022_02
)
SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'pickup_out_of_period' AS reason FROM trips WHERE NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00', false)
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'dropoff_out_of_period' AS reason FROM trips WHERE NOT coalesce(tpep_dropoff_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01 00:00:00', false)
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'payment_out_of_range' AS reason FROM trips WHERE NOT coalesce(payment_type BETWEEN 1 AND 6, false)
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'pickup_zone_out_of_range' AS reason FROM trips WHERE NOT coalesce(PULocationID BETWEEN 1 AND 265, false)
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'dropoff_zone_out_of_range' AS reason FROM trips WHERE NOT coalesce(DOLocationID BETWEEN 1 AND 265, false)
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'null_passengers' AS reason FROM trips WHERE passenger_count IS NULL
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'null_fare' AS reason FROM trips WHERE fare_amount IS NULL
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'null_tip' AS reason FROM trips WHERE tip_amount IS NULL
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'null_tolls' AS reason FROM trips WHERE tolls_amount IS NULL
UNION ALL SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, 'null_total' AS reason FROM trips WHERE total_amount IS NULL
