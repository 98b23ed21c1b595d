WITH leftmost AS (
    SELECT * FROM ({{shared/export_cells}})
    QUALIFY row_number() OVER (PARTITION BY line_id, column_name ORDER BY col_position) = 1
),
records AS (
    SELECT line_id, source_id,
        map_from_entries(list((lower(column_name), cell))) AS text_of,
        map_from_entries(list((column_name, regexp_extract(cell, '^ *([+-]?[0-9]+) *$', 1)))) AS digits_of
    FROM leftmost GROUP BY line_id, source_id
)
SELECT line_id, source_id,
    TRY_CAST(digits_of['encounter_id'] AS BIGINT) AS encounter_id,
    TRY_CAST(digits_of['patient_nbr'] AS BIGINT) AS patient_nbr,
    text_of['race'] AS race,
    text_of['gender'] AS gender,
    text_of['age'] AS age,
    TRY_CAST(digits_of['admission_type_id'] AS INTEGER) AS admission_type_id,
    TRY_CAST(digits_of['discharge_disposition_id'] AS INTEGER) AS discharge_disposition_id,
    TRY_CAST(digits_of['time_in_hospital'] AS INTEGER) AS time_in_hospital,
    TRY_CAST(digits_of['num_lab_procedures'] AS INTEGER) AS num_lab_procedures,
    TRY_CAST(digits_of['num_procedures'] AS INTEGER) AS num_procedures,
    TRY_CAST(digits_of['num_medications'] AS INTEGER) AS num_medications,
    TRY_CAST(digits_of['number_outpatient'] AS INTEGER) AS number_outpatient,
    TRY_CAST(digits_of['number_emergency'] AS INTEGER) AS number_emergency,
    TRY_CAST(digits_of['number_inpatient'] AS INTEGER) AS number_inpatient,
    TRY_CAST(digits_of['number_diagnoses'] AS INTEGER) AS number_diagnoses,
    text_of['a1cresult'] AS a1cresult,
    text_of['insulin'] AS insulin,
    text_of['change'] AS change,
    text_of['readmitted'] AS readmitted,
    text_of['diag_1'] AS diag_1,
    text_of['remarks'] AS remarks
FROM records
