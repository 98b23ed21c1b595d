SELECT 'loaded' AS table_name, count(*) AS n_rows, 27 AS n_columns FROM encounters
UNION ALL SELECT 'cohort', count(*), 28 FROM ({{clean_cohort}})
UNION ALL SELECT 'features', count(*), 16 FROM ({{clean_cohort}}) WHERE {{shared/is_complete}}
