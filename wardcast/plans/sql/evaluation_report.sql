SELECT model, coalesce(n, 0) AS n, n_rows - coalesce(n, 0) AS n_ignored, accuracy, auc, metrics.f1,
    best.threshold AS best_threshold, best.f1 AS best_f1,
    CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model) AS INTEGER) AS auc_rank
FROM (SELECT model, count(*) AS n_rows FROM risk_scores GROUP BY model)
LEFT JOIN ({{classification_metrics}}) metrics USING (model)
LEFT JOIN ({{roc_auc}}) USING (model)
LEFT JOIN ({{best_threshold}}) best USING (model)
