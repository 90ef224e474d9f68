-- late_trip_rows: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT 'yellow_2021_12' AS source_table, * FROM yellow_2021_12
  UNION ALL BY NAME SELECT 'yellow_2022_01' AS source_table, * FROM yellow_2022_01
  UNION ALL BY NAME SELECT 'yellow_2022_02' AS source_table, * FROM yellow_2022_02
), t AS (
  SELECT *, CASE source_table WHEN 'yellow_2021_12' THEN TIMESTAMP '2021-12-01'
                          WHEN 'yellow_2022_01' THEN TIMESTAMP '2022-01-01'
                          WHEN 'yellow_2022_02' THEN TIMESTAMP '2022-02-01' END AS month_start,
       CASE source_table WHEN 'yellow_2021_12' THEN TIMESTAMP '2022-01-01'
                          WHEN 'yellow_2022_01' THEN TIMESTAMP '2022-02-01'
                          WHEN 'yellow_2022_02' THEN TIMESTAMP '2022-03-01' END AS month_end FROM trips
)
SELECT source_table, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
       CASE WHEN tpep_pickup_datetime < month_start THEN 'before' ELSE 'after' END AS kind,
       CAST(CASE WHEN tpep_pickup_datetime < month_start
                 THEN date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(month_start AS DATE))
                 ELSE date_diff('day', CAST(month_end AS DATE) - INTERVAL 1 DAY, CAST(tpep_pickup_datetime AS DATE))
            END AS INTEGER) AS days_off
FROM t
WHERE tpep_pickup_datetime < month_start OR tpep_pickup_datetime >= month_end
