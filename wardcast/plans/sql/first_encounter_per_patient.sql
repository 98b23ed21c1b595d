SELECT *, count(*) OVER patient AS n_rows, count(DISTINCT encounter_id) OVER patient AS n_encounters
FROM encounters
WINDOW patient AS (PARTITION BY patient_nbr)
QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) = 1
