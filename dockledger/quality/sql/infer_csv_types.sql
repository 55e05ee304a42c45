SELECT
    feed, file_name, column_name,
    CASE WHEN bool_or(NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'string'
         WHEN bool_or(cell IS NULL OR cell LIKE '%.%') THEN 'double'
         ELSE 'bigint' END AS inferred_type,
    count(*) - count(cell) AS null_count
FROM (
    SELECT *, fields[list_position(header, column_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {csv_values})
)
GROUP BY feed, file_name, column_name
