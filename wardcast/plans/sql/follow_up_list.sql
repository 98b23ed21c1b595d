WITH best AS (SELECT model FROM ({{roc_auc}}) WHERE auc IS NOT NULL ORDER BY auc DESC, model LIMIT 1)
SELECT encounter_id, patient_nbr, model, score, threshold,
    row_number() OVER (ORDER BY score DESC, encounter_id) AS priority
FROM risk_scores
JOIN best USING (model)
JOIN ({{best_threshold}}) USING (model)
LEFT JOIN (SELECT DISTINCT encounter_id, patient_nbr FROM new_encounters) USING (encounter_id)
WHERE score BETWEEN threshold AND 1 AND NOT isnan(score)
