SELECT feature, feature_no, count(*) AS n, avg(x) AS mean,
    if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM (
    SELECT unnest({{shared/feature_names}}) AS feature,
        CAST(generate_subscripts(features, 1) AS INTEGER) AS feature_no, unnest(features) AS x
    FROM ({{feature_matrix}}))
GROUP BY feature, feature_no
