WITH survivors AS (
    SELECT *, min(encounter_id) FILTER (NOT is_late) OVER (PARTITION BY patient_nbr) AS stored_id
    FROM (SELECT *, false AS is_late FROM encounters UNION ALL SELECT *, true FROM late_encounters)
    QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id, is_late DESC) = 1
)
SELECT patient_nbr, encounter_id, race, gender, age, {{shared/integer_features}},
    a1cresult, insulin, change, {{shared/label}} AS readmitted, {{shared/age_numeric}} AS age_numeric,
    CASE WHEN stored_id IS NULL THEN 'inserted' WHEN encounter_id < stored_id THEN 'replaced'
        WHEN is_late THEN 'updated' ELSE 'kept' END AS merge_action
FROM (SELECT * REPLACE ({{shared/nulled_categories}}) FROM survivors)
