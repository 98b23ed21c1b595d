SELECT * EXCLUDE (found_in) REPLACE (
        {{shared/nulled_categories}},
        nullif(nullif(diag_1, '?'), 'None') AS diag_1,
        {{shared/label}} AS readmitted),
    {{shared/age_numeric}} AS age_numeric
FROM ({{attach_targets}})
