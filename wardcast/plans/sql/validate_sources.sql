WITH files AS (
    SELECT source_id, list(column_name) AS names,
        CASE WHEN NOT bool_or(column_name = 'readmitted') THEN 'no_target'
            WHEN bool_or(is_duplicate) THEN 'name_collision' END AS problem
    FROM ({{canonical_headers}}) GROUP BY source_id
),
offers AS (
    SELECT *, [
        replace(feature, 'a1cresult', 'A1Cresult') FOR feature IN {{shared/feature_names}}
        IF list_contains(names, feature) OR feature = 'a1cresult'
            OR (feature = 'age_numeric' AND list_contains(names, 'age'))
    ] AS offered
    FROM files
)
SELECT source_id, problem IS NULL AS accepted, problem,
    list_contains(names, 'patient_nbr') AS has_patient_key,
    NOT list_contains(names, 'A1Cresult') AS a1c_added,
    array_to_string(offered, ',') AS features, CAST(len(offered) AS INTEGER) AS n_features
FROM offers
