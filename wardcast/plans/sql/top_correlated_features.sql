SELECT feature, corr(x, label) AS correlation,
    CAST(row_number() OVER (ORDER BY abs(corr(x, label)) DESC, feature) AS INTEGER) AS "rank"
FROM (
    SELECT label, unnest({{shared/feature_names}}) AS feature, unnest(features) AS x
    FROM ({{feature_matrix}}))
GROUP BY feature
HAVING min(x) < max(x) AND min(label) < max(label)
ORDER BY "rank"
LIMIT 8
