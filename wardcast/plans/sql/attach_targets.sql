SELECT coalesce(f.row_no, t.row_no) AS row_no, f.* EXCLUDE (row_no), t.readmitted,
    CASE WHEN t.row_no IS NULL THEN 'features' WHEN f.row_no IS NULL THEN 'targets' ELSE 'both' END
        AS found_in
FROM delivered_features f FULL JOIN delivered_targets t ON f.row_no = t.row_no
