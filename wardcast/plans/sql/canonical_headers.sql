WITH split AS (
    SELECT source_id, coalesce({{shared/record_fields}}, string_split(record, ',')) AS fields
    FROM (SELECT source_id, header AS record FROM export_sources)
),
named AS (
    SELECT *, replace(lower(regexp_replace(raw_name, {{shared/outer_white_space}}, '', 'g')), ' ', '_') AS plain
    FROM (
        SELECT source_id, CAST(generate_subscripts(fields, 1) AS INTEGER) AS col_position,
            unnest(fields) AS raw_name
        FROM split)
),
resolved AS (
    SELECT source_id, col_position, raw_name,
        CASE WHEN plain IN ('a1c_result', 'a1cresult') THEN 'A1Cresult'
            WHEN plain = 'hba1c_result'
                AND NOT bool_or(plain IN ('a1c_result', 'a1cresult')) OVER (PARTITION BY source_id)
                THEN 'A1Cresult'
            ELSE plain END AS column_name
    FROM named
)
SELECT *, count(*) OVER (PARTITION BY source_id, column_name) > 1 AS is_duplicate FROM resolved
