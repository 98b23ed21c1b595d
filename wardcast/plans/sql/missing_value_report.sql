WITH cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM encounters)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (cell = '?') AS n_question, count(*) FILTER (cell = 'None') AS n_none,
    count(*) FILTER (cell NOT IN ('?', 'None')
        AND lower(regexp_replace(cell, {{shared/outer_white_space}}, '', 'g')) IN ('', '?', 'none'))
        AS n_suspect,
    (n_null + n_question + n_none) / n_rows AS missing_share
FROM cells
GROUP BY column_name
