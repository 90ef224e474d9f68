-- refiled_trips: all pairs of different trips between the same zones.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), single AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
           store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount + 0 AS fare_amount, extra + 0 AS extra,
           mta_tax + 0 AS mta_tax, tip_amount + 0 AS tip_amount, tolls_amount + 0 AS tolls_amount,
           improvement_surcharge + 0 AS improvement_surcharge, total_amount + 0 AS total_amount,
           congestion_surcharge + 0 AS congestion_surcharge, airport_fee + 0 AS airport_fee
    FROM trips)
), found AS (
  SELECT a.n, count(*) AS matches
  FROM single a JOIN single b ON a.VendorID = b.VendorID AND a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
    AND a.n <> b.n
    AND a.tpep_pickup_datetime BETWEEN b.tpep_pickup_datetime - INTERVAL 2 MINUTE AND b.tpep_pickup_datetime + INTERVAL 2 MINUTE
    AND a.tpep_dropoff_datetime BETWEEN b.tpep_dropoff_datetime - INTERVAL 2 MINUTE AND b.tpep_dropoff_datetime + INTERVAL 2 MINUTE
  GROUP BY a.n
)
SELECT single.* EXCLUDE (n), matches FROM single JOIN found USING (n)
