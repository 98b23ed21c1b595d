WITH vocabulary AS ({{category_vocabulary}}),
defaults AS (
    SELECT column_name, max(code) FILTER (is_mode) AS mode_code, count(*) AS unseen_code
    FROM vocabulary GROUP BY ALL
),
cells AS (
    SELECT encounter_id,
        unnest(['race', 'gender', 'a1cresult', 'insulin', 'change']) AS column_name,
        unnest([race, gender, a1cresult, insulin, change]) AS category
    FROM stays
),
codes AS (
    SELECT encounter_id,
        map_from_entries(list((column_name, CAST(
            coalesce(code, if(category IS NULL, mode_code, unseen_code), 0) AS INTEGER)))) AS code_of,
        CAST(count(*) FILTER (category IS NOT NULL AND code IS NULL) AS INTEGER) AS n_unseen
    FROM cells LEFT JOIN vocabulary USING (column_name, category) LEFT JOIN defaults USING (column_name)
    GROUP BY encounter_id
)
SELECT * REPLACE (
    code_of['race'] AS race, code_of['gender'] AS gender, code_of['a1cresult'] AS a1cresult,
    code_of['insulin'] AS insulin, code_of['change'] AS change)
FROM stays JOIN codes USING (encounter_id)
