WITH loaded AS (SELECT encounter_id, {{shared/label}} AS label FROM encounters),
cohort AS ({{shared/cohort}}),
stages AS (
    SELECT 'loaded' AS stage, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive FROM loaded
    UNION ALL SELECT 'distinct', count(*), count(*) FILTER (label = 1) FROM (SELECT DISTINCT * FROM loaded)
    UNION ALL SELECT 'cohort', count(*), count(*) FILTER (label = 1) FROM cohort
    UNION ALL SELECT 'complete', count(*), count(*) FILTER (label = 1) FROM cohort
    WHERE {{shared/is_complete}}
)
SELECT *, n_positive / nullif(n_rows, 0) AS positive_rate FROM stages
