SELECT column_name, category, count(*) AS n, count(*) FILTER (label = 1) AS n_positive,
    avg(label) AS positive_rate
FROM (
    SELECT * REPLACE (CAST(admission_type_id AS VARCHAR) AS admission_type_id,
        CAST(discharge_disposition_id AS VARCHAR) AS discharge_disposition_id)
    FROM ({{shared/cohort}})
) UNPIVOT (category FOR column_name IN (
    race, gender, admission_type_id, discharge_disposition_id, a1cresult, insulin, change,
    diag_1, diag_2, diag_3, metformin, glipizide, acarbose))
GROUP BY column_name, category
