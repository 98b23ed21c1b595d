WITH stays AS ({{shared/cohort}})
SELECT encounter_id, race, gender, a1cresult, insulin, change FROM ({{shared/coded_stays}})
