-- activity_totals: each subtotal straight from the trips.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
)
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID, payment_type, count(*) AS trips,
       sum(coalesce(tip_amount, 0)::DECIMAL(18,2))::DECIMAL(18,2) AS tips,
       sum(coalesce(total_amount, 0)::DECIMAL(18,2))::DECIMAL(18,2) AS charged
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
GROUP BY CUBE (date_trunc('hour', tpep_pickup_datetime), PULocationID, payment_type)
