-- monthly_csv_lines: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), tip_input AS (
  SELECT tpep_dropoff_datetime, tip_amount, tolls_amount, total_amount, payment_type,
         total_amount - tolls_amount AS d
  FROM trips
  WHERE tpep_dropoff_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND payment_type = 1
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
), agg AS (
  SELECT year(tpep_dropoff_datetime) AS y, month(tpep_dropoff_datetime) AS m, count(*) AS trips,
         avg(CASE WHEN d <> 0 THEN tip_amount / d
            WHEN tip_amount = 0 THEN 0.0
            WHEN tip_amount > 0 THEN 'Infinity'::DOUBLE
            ELSE '-Infinity'::DOUBLE END) AS r
  FROM tip_input GROUP BY 1, 2
), report AS (
SELECT CAST(y AS INTEGER) AS year, printf('%02d', m) AS month,
       CASE WHEN isnan(r) THEN 'NaN' WHEN isinf(r) AND r > 0 THEN '∞' WHEN isinf(r) THEN '-∞'
            ELSE rtrim(rtrim(printf('%.4f', r), '0'), '.') END AS avgRatio,
       trips AS count
FROM agg
), lines AS (
  SELECT printf('%04d-%02d', year, CAST(month AS INTEGER)) AS k, CASE WHEN contains(trim(coalesce(CAST(year AS VARCHAR), '')), ';') OR contains(trim(coalesce(CAST(year AS VARCHAR), '')), '"') THEN '"' || replace(trim(coalesce(CAST(year AS VARCHAR), '')), '"', '\"') || '"' ELSE trim(coalesce(CAST(year AS VARCHAR), '')) END || ';' || CASE WHEN contains(trim(coalesce(month, '')), ';') OR contains(trim(coalesce(month, '')), '"') THEN '"' || replace(trim(coalesce(month, '')), '"', '\"') || '"' ELSE trim(coalesce(month, '')) END || ';' || CASE WHEN contains(trim(coalesce(avgRatio, '')), ';') OR contains(trim(coalesce(avgRatio, '')), '"') THEN '"' || replace(trim(coalesce(avgRatio, '')), '"', '\"') || '"' ELSE trim(coalesce(avgRatio, '')) END || ';' || CASE WHEN contains(trim(coalesce(CAST(count AS VARCHAR), '')), ';') OR contains(trim(coalesce(CAST(count AS VARCHAR), '')), '"') THEN '"' || replace(trim(coalesce(CAST(count AS VARCHAR), '')), '"', '\"') || '"' ELSE trim(coalesce(CAST(count AS VARCHAR), '')) END AS line FROM report
)
SELECT CAST(1 AS INTEGER) AS line_no, 'year;month;avgRatio;count' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY k) + 1 AS INTEGER), line FROM lines
