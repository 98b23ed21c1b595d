SELECT model, encounter_id, score, CAST(score > 0.5 AS INTEGER) AS prediction, threshold,
    CAST(score >= threshold AS INTEGER) AS flagged
FROM risk_scores LEFT JOIN ({{best_threshold}}) USING (model)
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
