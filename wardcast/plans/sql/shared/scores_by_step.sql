SELECT *, (10 + 5 * step) / 100 AS threshold
FROM (SELECT *, CAST(unnest(range(14)) AS INTEGER) AS step FROM ({{shared/usable_scores}}))
