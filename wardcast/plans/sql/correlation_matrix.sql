WITH cells AS (
    SELECT encounter_id, name, x
    FROM ({{clean_cohort}}) UNPIVOT INCLUDE NULLS (x FOR name IN (
        age_numeric, time_in_hospital, num_lab_procedures, num_medications, number_inpatient,
        number_emergency, number_diagnoses, readmitted))
)
SELECT a.name AS col_a, b.name AS col_b, count(*) FILTER (a.x IS NOT NULL AND b.x IS NOT NULL) AS n,
    nullif(corr(a.x, b.x), CAST('NaN' AS DOUBLE)) AS correlation
FROM cells a JOIN cells b USING (encounter_id)
GROUP BY a.name, b.name
