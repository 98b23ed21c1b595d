SELECT encounter_id, age, {{shared/age_numeric}} AS age_numeric FROM encounters
