WITH ranked AS (
    SELECT *, {{shared/mid_rank}} AS mid_rank
    FROM ({{shared/usable_scores}})
    WHERE fold IS NULL
    WINDOW by_score AS (PARTITION BY model ORDER BY score)
),
counts AS (
    SELECT model, count(*) AS n, {{shared/auc}} AS auc, {{shared/confusion_counts}}
    FROM ranked GROUP BY model
)
SELECT model, n, (tp + tn) / n AS accuracy, auc, f1 FROM (SELECT *, {{shared/trade_off}} FROM counts)
