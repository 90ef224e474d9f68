-- load_zone_lookup: DuckDB statement over the raw tables registered as views.
SELECT TRY_CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone,
       coalesce(Borough, 'null') || ' - ' || coalesce(Zone, 'null') AS label
FROM taxi_zones
WHERE regexp_full_match(LocationID, '[0-9]+')
