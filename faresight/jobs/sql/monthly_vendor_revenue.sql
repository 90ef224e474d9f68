-- monthly_vendor_revenue: DuckDB statement over the raw tables registered as views.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), cents AS (
  SELECT CAST(year(tpep_dropoff_datetime) AS INT) AS year, CAST(month(tpep_dropoff_datetime) AS INT) AS month, VendorID,
         CAST(round(total_amount * 100) AS BIGINT) AS charged,
         CAST(round(coalesce(fare_amount, 0) * 100) AS BIGINT) AS fares,
         CAST(round(coalesce(tip_amount, 0) * 100) AS BIGINT) AS tips,
         CAST(round(coalesce(tolls_amount, 0) * 100) AS BIGINT) AS tolls,
         CAST(round(coalesce(extra, 0) * 100) + round(coalesce(mta_tax, 0) * 100) + round(coalesce(improvement_surcharge, 0) * 100)
              + round(coalesce(congestion_surcharge, 0) * 100) + round(coalesce(airport_fee, 0) * 100) AS BIGINT) AS other
  FROM trips WHERE tpep_dropoff_datetime >= '2021-12-01' AND tpep_dropoff_datetime < '2022-03-01'
), sums AS (
  SELECT year, month, VendorID, count(*) AS trips, count(*) - count(charged) AS null_totals,
         coalesce(sum(charged), 0) AS charged,
         coalesce(sum(fares) FILTER (charged IS NOT NULL), 0) AS fares,
         coalesce(sum(tips) FILTER (charged IS NOT NULL), 0) AS tips,
         coalesce(sum(tolls) FILTER (charged IS NOT NULL), 0) AS tolls,
         coalesce(sum(other) FILTER (charged IS NOT NULL), 0) AS other,
         count(*) FILTER (charged <> fares + tips + tolls + other) AS mismatched_trips
  FROM cents GROUP BY year, month, VendorID
)
SELECT year, month, VendorID, trips, null_totals,
       CAST(charged / 100 AS DECIMAL(18,2)) AS charged, CAST(fares / 100 AS DECIMAL(18,2)) AS fares,
       CAST(tips / 100 AS DECIMAL(18,2)) AS tips, CAST(tolls / 100 AS DECIMAL(18,2)) AS tolls,
       CAST(other / 100 AS DECIMAL(18,2)) AS other_charges,
       CAST((charged - fares - tips - tolls - other) / 100 AS DECIMAL(18,2)) AS unexplained, mismatched_trips
FROM sums
