WITH stays AS (
    SELECT DISTINCT * REPLACE ({{shared/nulled_categories}}), {{shared/age_numeric}} AS age_numeric
    FROM new_encounters
),
cells AS (
    SELECT encounter_id, n_unseen, unnest(range(1, 17)) AS feature_no,
        unnest({{shared/feature_vector}}) AS x
    FROM ({{shared/coded_stays}})
),
scaled AS (
    SELECT encounter_id, n_unseen, list((x - mean) / scale ORDER BY feature_no) AS z
    FROM cells JOIN ({{scaler_statistics}}) USING (feature_no)
    GROUP BY encounter_id, n_unseen
)
SELECT encounter_id, {{shared/z_scores}}, n_unseen, list_count(z) = 16 AS is_complete FROM scaled
