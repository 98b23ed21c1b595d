SELECT encounter_id, label, race, gender, age_numeric, {{shared/integer_features}},
    a1cresult, insulin, change
FROM ({{shared/cohort}})
