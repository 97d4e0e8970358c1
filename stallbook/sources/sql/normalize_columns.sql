-- Each header variant's names, as written and normalised.
WITH variants AS (
    SELECT source_table, header_line, string_split(header_line, ',') AS names,
           count(*) AS record_count
    FROM csv_records GROUP BY ALL
), positions AS (
    SELECT *, generate_subscripts(names, 1)::INT AS position, unnest(names) AS raw_name
    FROM variants
)
SELECT source_table, header_line, position, raw_name,
       lower(regexp_replace(raw_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS column_name,
       record_count
FROM positions
