SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
    unnest([tn, fp, fn, tp]) AS n
FROM (SELECT model, {{shared/confusion_counts}} FROM ({{shared/usable_scores}}) GROUP BY model)
