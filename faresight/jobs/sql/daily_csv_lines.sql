-- daily_csv_lines: DuckDB statement over the raw tables registered as views.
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
), report AS (
SELECT strftime(day, '%Y-%m-%d') AS day,
       max(CASE WHEN rank = 1 THEN label END) AS location1,
       max(CASE WHEN rank = 2 THEN label END) AS location2,
       max(CASE WHEN rank = 3 THEN label END) AS location3,
       max(CASE WHEN rank = 4 THEN label END) AS location4,
       max(CASE WHEN rank = 5 THEN label END) AS location5,
       max(CASE WHEN rank = 1 THEN CAST(trips AS VARCHAR) END) AS trips1,
       max(CASE WHEN rank = 2 THEN CAST(trips AS VARCHAR) END) AS trips2,
       max(CASE WHEN rank = 3 THEN CAST(trips AS VARCHAR) END) AS trips3,
       max(CASE WHEN rank = 4 THEN CAST(trips AS VARCHAR) END) AS trips4,
       max(CASE WHEN rank = 5 THEN CAST(trips AS VARCHAR) END) AS trips5,
       max(CASE WHEN rank = 1 THEN rtrim(rtrim(printf('%.4f', avg_passengers), '0'), '.') END) AS meanPassengers1,
       max(CASE WHEN rank = 2 THEN rtrim(rtrim(printf('%.4f', avg_passengers), '0'), '.') END) AS meanPassengers2,
       max(CASE WHEN rank = 3 THEN rtrim(rtrim(printf('%.4f', avg_passengers), '0'), '.') END) AS meanPassengers3,
       max(CASE WHEN rank = 4 THEN rtrim(rtrim(printf('%.4f', avg_passengers), '0'), '.') END) AS meanPassengers4,
       max(CASE WHEN rank = 5 THEN rtrim(rtrim(printf('%.4f', avg_passengers), '0'), '.') END) AS meanPassengers5,
       max(CASE WHEN rank = 1 THEN rtrim(rtrim(printf('%.4f', avg_fare), '0'), '.') END) AS meanFareAmount1,
       max(CASE WHEN rank = 2 THEN rtrim(rtrim(printf('%.4f', avg_fare), '0'), '.') END) AS meanFareAmount2,
       max(CASE WHEN rank = 3 THEN rtrim(rtrim(printf('%.4f', avg_fare), '0'), '.') END) AS meanFareAmount3,
       max(CASE WHEN rank = 4 THEN rtrim(rtrim(printf('%.4f', avg_fare), '0'), '.') END) AS meanFareAmount4,
       max(CASE WHEN rank = 5 THEN rtrim(rtrim(printf('%.4f', avg_fare), '0'), '.') END) AS meanFareAmount5,
       max(CASE WHEN rank = 1 THEN rtrim(rtrim(printf('%.4f', stddev_pop_fare), '0'), '.') END) AS stDevFareAmount1,
       max(CASE WHEN rank = 2 THEN rtrim(rtrim(printf('%.4f', stddev_pop_fare), '0'), '.') END) AS stDevFareAmount2,
       max(CASE WHEN rank = 3 THEN rtrim(rtrim(printf('%.4f', stddev_pop_fare), '0'), '.') END) AS stDevFareAmount3,
       max(CASE WHEN rank = 4 THEN rtrim(rtrim(printf('%.4f', stddev_pop_fare), '0'), '.') END) AS stDevFareAmount4,
       max(CASE WHEN rank = 5 THEN rtrim(rtrim(printf('%.4f', stddev_pop_fare), '0'), '.') END) AS stDevFareAmount5
FROM top
GROUP BY day
), lines AS (
  SELECT day AS k, CASE WHEN contains(trim(coalesce(day, '')), ';') OR contains(trim(coalesce(day, '')), '"') THEN '"' || replace(trim(coalesce(day, '')), '"', '\"') || '"' ELSE trim(coalesce(day, '')) END || ';' || CASE WHEN contains(trim(coalesce(location1, '')), ';') OR contains(trim(coalesce(location1, '')), '"') THEN '"' || replace(trim(coalesce(location1, '')), '"', '\"') || '"' ELSE trim(coalesce(location1, '')) END || ';' || CASE WHEN contains(trim(coalesce(location2, '')), ';') OR contains(trim(coalesce(location2, '')), '"') THEN '"' || replace(trim(coalesce(location2, '')), '"', '\"') || '"' ELSE trim(coalesce(location2, '')) END || ';' || CASE WHEN contains(trim(coalesce(location3, '')), ';') OR contains(trim(coalesce(location3, '')), '"') THEN '"' || replace(trim(coalesce(location3, '')), '"', '\"') || '"' ELSE trim(coalesce(location3, '')) END || ';' || CASE WHEN contains(trim(coalesce(location4, '')), ';') OR contains(trim(coalesce(location4, '')), '"') THEN '"' || replace(trim(coalesce(location4, '')), '"', '\"') || '"' ELSE trim(coalesce(location4, '')) END || ';' || CASE WHEN contains(trim(coalesce(location5, '')), ';') OR contains(trim(coalesce(location5, '')), '"') THEN '"' || replace(trim(coalesce(location5, '')), '"', '\"') || '"' ELSE trim(coalesce(location5, '')) END || ';' || CASE WHEN contains(trim(coalesce(trips1, '')), ';') OR contains(trim(coalesce(trips1, '')), '"') THEN '"' || replace(trim(coalesce(trips1, '')), '"', '\"') || '"' ELSE trim(coalesce(trips1, '')) END || ';' || CASE WHEN contains(trim(coalesce(trips2, '')), ';') OR contains(trim(coalesce(trips2, '')), '"') THEN '"' || replace(trim(coalesce(trips2, '')), '"', '\"') || '"' ELSE trim(coalesce(trips2, '')) END || ';' || CASE WHEN contains(trim(coalesce(trips3, '')), ';') OR contains(trim(coalesce(trips3, '')), '"') THEN '"' || replace(trim(coalesce(trips3, '')), '"', '\"') || '"' ELSE trim(coalesce(trips3, '')) END || ';' || CASE WHEN contains(trim(coalesce(trips4, '')), ';') OR contains(trim(coalesce(trips4, '')), '"') THEN '"' || replace(trim(coalesce(trips4, '')), '"', '\"') || '"' ELSE trim(coalesce(trips4, '')) END || ';' || CASE WHEN contains(trim(coalesce(trips5, '')), ';') OR contains(trim(coalesce(trips5, '')), '"') THEN '"' || replace(trim(coalesce(trips5, '')), '"', '\"') || '"' ELSE trim(coalesce(trips5, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanPassengers1, '')), ';') OR contains(trim(coalesce(meanPassengers1, '')), '"') THEN '"' || replace(trim(coalesce(meanPassengers1, '')), '"', '\"') || '"' ELSE trim(coalesce(meanPassengers1, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanPassengers2, '')), ';') OR contains(trim(coalesce(meanPassengers2, '')), '"') THEN '"' || replace(trim(coalesce(meanPassengers2, '')), '"', '\"') || '"' ELSE trim(coalesce(meanPassengers2, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanPassengers3, '')), ';') OR contains(trim(coalesce(meanPassengers3, '')), '"') THEN '"' || replace(trim(coalesce(meanPassengers3, '')), '"', '\"') || '"' ELSE trim(coalesce(meanPassengers3, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanPassengers4, '')), ';') OR contains(trim(coalesce(meanPassengers4, '')), '"') THEN '"' || replace(trim(coalesce(meanPassengers4, '')), '"', '\"') || '"' ELSE trim(coalesce(meanPassengers4, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanPassengers5, '')), ';') OR contains(trim(coalesce(meanPassengers5, '')), '"') THEN '"' || replace(trim(coalesce(meanPassengers5, '')), '"', '\"') || '"' ELSE trim(coalesce(meanPassengers5, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanFareAmount1, '')), ';') OR contains(trim(coalesce(meanFareAmount1, '')), '"') THEN '"' || replace(trim(coalesce(meanFareAmount1, '')), '"', '\"') || '"' ELSE trim(coalesce(meanFareAmount1, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanFareAmount2, '')), ';') OR contains(trim(coalesce(meanFareAmount2, '')), '"') THEN '"' || replace(trim(coalesce(meanFareAmount2, '')), '"', '\"') || '"' ELSE trim(coalesce(meanFareAmount2, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanFareAmount3, '')), ';') OR contains(trim(coalesce(meanFareAmount3, '')), '"') THEN '"' || replace(trim(coalesce(meanFareAmount3, '')), '"', '\"') || '"' ELSE trim(coalesce(meanFareAmount3, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanFareAmount4, '')), ';') OR contains(trim(coalesce(meanFareAmount4, '')), '"') THEN '"' || replace(trim(coalesce(meanFareAmount4, '')), '"', '\"') || '"' ELSE trim(coalesce(meanFareAmount4, '')) END || ';' || CASE WHEN contains(trim(coalesce(meanFareAmount5, '')), ';') OR contains(trim(coalesce(meanFareAmount5, '')), '"') THEN '"' || replace(trim(coalesce(meanFareAmount5, '')), '"', '\"') || '"' ELSE trim(coalesce(meanFareAmount5, '')) END || ';' || CASE WHEN contains(trim(coalesce(stDevFareAmount1, '')), ';') OR contains(trim(coalesce(stDevFareAmount1, '')), '"') THEN '"' || replace(trim(coalesce(stDevFareAmount1, '')), '"', '\"') || '"' ELSE trim(coalesce(stDevFareAmount1, '')) END || ';' || CASE WHEN contains(trim(coalesce(stDevFareAmount2, '')), ';') OR contains(trim(coalesce(stDevFareAmount2, '')), '"') THEN '"' || replace(trim(coalesce(stDevFareAmount2, '')), '"', '\"') || '"' ELSE trim(coalesce(stDevFareAmount2, '')) END || ';' || CASE WHEN contains(trim(coalesce(stDevFareAmount3, '')), ';') OR contains(trim(coalesce(stDevFareAmount3, '')), '"') THEN '"' || replace(trim(coalesce(stDevFareAmount3, '')), '"', '\"') || '"' ELSE trim(coalesce(stDevFareAmount3, '')) END || ';' || CASE WHEN contains(trim(coalesce(stDevFareAmount4, '')), ';') OR contains(trim(coalesce(stDevFareAmount4, '')), '"') THEN '"' || replace(trim(coalesce(stDevFareAmount4, '')), '"', '\"') || '"' ELSE trim(coalesce(stDevFareAmount4, '')) END || ';' || CASE WHEN contains(trim(coalesce(stDevFareAmount5, '')), ';') OR contains(trim(coalesce(stDevFareAmount5, '')), '"') THEN '"' || replace(trim(coalesce(stDevFareAmount5, '')), '"', '\"') || '"' ELSE trim(coalesce(stDevFareAmount5, '')) END AS line FROM report
)
SELECT CAST(1 AS INTEGER) AS line_no, 'day;location1;location2;location3;location4;location5;trips1;trips2;trips3;trips4;trips5;meanPassengers1;meanPassengers2;meanPassengers3;meanPassengers4;meanPassengers5;meanFareAmount1;meanFareAmount2;meanFareAmount3;meanFareAmount4;meanFareAmount5;stDevFareAmount1;stDevFareAmount2;stDevFareAmount3;stDevFareAmount4;stDevFareAmount5' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY k) + 1 AS INTEGER), line FROM lines
