SELECT column_name, category,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS code,
    count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1 AS is_mode
FROM ({{clean_cohort}}) UNPIVOT (category FOR column_name IN (race, gender, a1cresult, insulin, change))
GROUP BY column_name, category
