-- uses: catalog_current
-- Current stations whose name followed by locality contains 'delhi', ignoring case (DuckDB).
SELECT station_id, name, locality, list_position FROM catalog_current
WHERE contains(lower(COALESCE(name, '') || COALESCE(locality, '')), 'delhi')
