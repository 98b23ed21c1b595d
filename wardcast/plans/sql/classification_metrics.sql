SELECT model, n, (tp + tn) / n AS accuracy, {{shared/trade_off}}
FROM (
    SELECT model, count(*) AS n, {{shared/confusion_counts}}
    FROM ({{shared/usable_scores}})
    GROUP BY model)
