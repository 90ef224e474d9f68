-- validate_zone_lookup: DuckDB statement over the raw tables registered as views.
WITH z AS (
  SELECT *, coalesce(regexp_full_match(LocationID, '[0-9]+'), false) AS num FROM taxi_zones
), c AS (
  SELECT *, count(*) OVER (PARTITION BY CASE WHEN num THEN TRY_CAST(LocationID AS BIGINT) END) AS same FROM z
)
SELECT LocationID, 'non_numeric_id' AS problem FROM c WHERE NOT num
UNION ALL SELECT LocationID, 'repeated_id' FROM c WHERE num AND same > 1
UNION ALL SELECT LocationID, 'null_borough' FROM c WHERE Borough IS NULL
UNION ALL SELECT LocationID, 'null_zone' FROM c WHERE Zone IS NULL
UNION ALL SELECT LocationID, 'untrimmed_text' FROM c
  WHERE coalesce(regexp_matches(Borough, '^\s|\s$'), false) OR coalesce(regexp_matches(Zone, '^\s|\s$'), false)
