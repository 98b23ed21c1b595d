WITH modes AS ({{column_modes}})
SELECT encounter_id,
    coalesce(race, (SELECT "mode" FROM modes WHERE column_name = 'race')) AS race,
    coalesce(gender, (SELECT "mode" FROM modes WHERE column_name = 'gender')) AS gender,
    coalesce(a1cresult, (SELECT "mode" FROM modes WHERE column_name = 'a1cresult')) AS a1cresult,
    coalesce(insulin, (SELECT "mode" FROM modes WHERE column_name = 'insulin')) AS insulin,
    coalesce(change, (SELECT "mode" FROM modes WHERE column_name = 'change')) AS change,
    CAST((SELECT count(*) FROM modes) - list_count([race, gender, a1cresult, insulin, change])
        AS INTEGER) AS n_filled
FROM ({{clean_cohort}})
