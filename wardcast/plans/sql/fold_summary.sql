WITH ranked AS (
    SELECT *, {{shared/mid_rank}} AS mid_rank
    FROM ({{shared/usable_scores}})
    WHERE fold IS NOT NULL
    WINDOW by_score AS (PARTITION BY model, fold ORDER BY score)
)
SELECT model, CAST(count(auc) AS INTEGER) AS n_folds, avg(auc) AS auc_mean,
    stddev_pop(auc) AS auc_std, min(auc) AS auc_min, max(auc) AS auc_max
FROM (SELECT model, {{shared/auc}} AS auc FROM ranked GROUP BY model, fold)
GROUP BY model
