-- Readings-file lines whose content repeats an earlier line, with the first such line (DuckDB).
SELECT line_no, location_id, first_line_no FROM (
  SELECT line_no, location_id,
         MIN(line_no) OVER (PARTITION BY location_id, location_name, city, parameter, date, value, unit) AS first_line_no
  FROM raw_readings
) WHERE line_no > first_line_no
