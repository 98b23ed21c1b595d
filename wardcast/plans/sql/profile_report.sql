WITH by_label AS (
    SELECT 'class' AS section, label, unnest(['n', 'share']) AS item, unnest([n, share]) AS value
    FROM ({{class_distribution}})
    UNION ALL
    SELECT if(feature = 'age_numeric', 'age_histogram', 'stay_histogram'), label,
        CAST(bin_no AS VARCHAR), n
    FROM ({{histogram_by_class}})
    UNION ALL
    SELECT 'inpatient_box', label,
        unnest(['q1', 'median', 'q3', 'whisker_lo', 'whisker_hi', 'n_outliers']),
        unnest([q1, median, q3, whisker_lo, whisker_hi, n_outliers])
    FROM ({{box_stats_by_class}})
    UNION ALL
    SELECT 'insulin', unnest([0, 1]), insulin, unnest([n_not_readmitted, n_readmitted])
    FROM ({{insulin_crosstab}})
)
SELECT section, CAST(label AS VARCHAR) AS series, item, value FROM by_label
UNION ALL
SELECT 'correlation', col_a, col_b, correlation FROM ({{correlation_matrix}})
