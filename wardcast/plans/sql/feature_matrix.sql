WITH stays AS ({{shared/cohort}})
SELECT encounter_id, label, {{shared/feature_vector}} AS features
FROM ({{shared/coded_stays}})
WHERE {{shared/is_complete}}
