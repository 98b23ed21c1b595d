WITH first_stays AS (
    SELECT stays.* EXCLUDE (diag_1, remarks)
    FROM ({{csv_scan}}) stays JOIN ({{validate_sources}}) USING (source_id)
    WHERE accepted
    QUALIFY NOT has_patient_key OR row_number() OVER (
        PARTITION BY source_id, patient_nbr ORDER BY encounter_id NULLS LAST, line_id) = 1
)
SELECT * REPLACE ({{shared/nulled_categories}}, {{shared/label}} AS readmitted),
    {{shared/age_numeric}} AS age_numeric
FROM first_stays
