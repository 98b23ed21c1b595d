SELECT row_number() OVER (ORDER BY encounter_id) AS row_position, encounter_id, patient_nbr
FROM encounters
