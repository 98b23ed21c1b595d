WITH headers AS ({{canonical_headers}}),
records AS (
    SELECT line_id, source_id, {{shared/record_fields}} AS fields
    FROM (SELECT *, line_text AS record FROM export_lines WHERE line_text <> '')
)
SELECT line_id, source_id, col_position, column_name,
    CASE WHEN fields[col_position] NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
        THEN fields[col_position] END AS cell
FROM records JOIN headers USING (source_id)
QUALIFY len(fields) <= count(*) OVER (PARTITION BY line_id)
