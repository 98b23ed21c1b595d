WITH cells AS (
    SELECT encounter_id, label, generate_subscripts(features, 1) AS feature_no, unnest(features) AS x
    FROM ({{feature_matrix}})
),
scaled AS (
    SELECT encounter_id, label, list((x - mean) / scale ORDER BY feature_no) AS z
    FROM cells JOIN ({{scaler_statistics}}) USING (feature_no)
    GROUP BY encounter_id, label
)
SELECT encounter_id, label, {{shared/z_scores}} FROM scaled
