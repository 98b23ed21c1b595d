SELECT encounter_id, age_numeric, time_in_hospital FROM ({{shared/cohort}}) WHERE label = 1
