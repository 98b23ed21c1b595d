SELECT * REPLACE (
        {{shared/nulled_categories}}, {{shared/nulled_other_texts}}, {{shared/label}} AS readmitted),
    {{shared/age_numeric}} AS age_numeric
FROM encounters
QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) = 1
