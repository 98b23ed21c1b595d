WITH classes AS (
    SELECT count(*) AS n, count(*) - (count(*) + 4) // 5 AS t,
        count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives
    FROM ({{shared/cohort}})
    WHERE {{shared/is_complete}}
),
quotas AS (
    SELECT *, t * positives // n + CAST(t * positives % n > t * negatives % n AS INTEGER) AS quota
    FROM classes
),
splits AS (
    SELECT 'train' AS split, t AS n_rows, quota AS n_positive FROM quotas
    UNION ALL SELECT 'test', n - t, positives - quota FROM quotas
)
SELECT split, n_rows, n_rows - n_positive AS n_negative, n_positive,
    n_positive / nullif(n_rows, 0) AS positive_rate, n_negative / nullif(n_positive, 0) AS class_ratio
FROM splits
