z[1] AS z_race,
z[2] AS z_gender,
z[3] AS z_age_numeric,
z[4] AS z_admission_type_id,
z[5] AS z_discharge_disposition_id,
z[6] AS z_time_in_hospital,
z[7] AS z_num_lab_procedures,
z[8] AS z_num_procedures,
z[9] AS z_num_medications,
z[10] AS z_number_outpatient,
z[11] AS z_number_emergency,
z[12] AS z_number_inpatient,
z[13] AS z_number_diagnoses,
z[14] AS z_a1cresult,
z[15] AS z_insulin,
z[16] AS z_change
