-- One current entry per station: latest listed_at, then greatest list_position (DuckDB).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY listed_at DESC, list_position DESC) AS rn
  FROM station_catalog
) WHERE rn = 1
