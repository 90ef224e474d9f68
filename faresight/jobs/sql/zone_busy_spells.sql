-- zone_busy_spells: a pickup more than ten minutes after the one before opens a spell.
WITH trips AS (
  SELECT * FROM yellow_2021_12
  UNION ALL BY NAME SELECT * FROM yellow_2022_01
  UNION ALL BY NAME SELECT * FROM yellow_2022_02
), marked AS (
  SELECT PULocationID, tpep_pickup_datetime AS t,
         coalesce(tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER zone > INTERVAL 10 MINUTE, true) AS opens
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
  WINDOW zone AS (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY PULocationID ORDER BY t) AS spell FROM marked
)
SELECT PULocationID, min(t) AS first_pickup, max(t) AS last_pickup, count(*) AS trips
FROM numbered GROUP BY PULocationID, spell
