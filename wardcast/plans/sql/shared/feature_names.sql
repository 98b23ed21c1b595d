['race', 'gender', 'age_numeric', 'admission_type_id', 'discharge_disposition_id',
 'time_in_hospital', 'num_lab_procedures', 'num_procedures', 'num_medications', 'number_outpatient',
 'number_emergency', 'number_inpatient', 'number_diagnoses', 'a1cresult', 'insulin', 'change']
