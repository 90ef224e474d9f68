-- trip_time_keys: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
       strftime(date_trunc('hour', tpep_pickup_datetime), '%Y-%m-%d.%H:00') AS hour_label,
       strftime(date_trunc('hour', tpep_pickup_datetime), '%Y-%m-%d %H:00:00.0') AS hour_label_sql,
       CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year,
       CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month,
       printf('%04d/%02d', year(tpep_dropoff_datetime), month(tpep_dropoff_datetime)) AS month_label,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_day
FROM trips
