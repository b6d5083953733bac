-- uses: catalog_current
-- City from a non-empty locality, else from the 'Site, City - Agency' name pattern (DuckDB).
SELECT station_id,
       CASE WHEN locality IS NOT NULL AND locality <> '' THEN locality
            WHEN name IS NULL THEN 'Unknown'
            WHEN regexp_matches(name, ',[\s\p{Z}]*([^-,]+?)[\s\p{Z}]*-')
              THEN regexp_replace(regexp_extract(name, ',[\s\p{Z}]*([^-,]+?)[\s\p{Z}]*-', 1),
                                  '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
            ELSE name END AS city
FROM catalog_current
