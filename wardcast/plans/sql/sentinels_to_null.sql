SELECT * REPLACE (
    {{shared/nulled_categories}},
    {{shared/nulled_other_texts}},
    nullif(nullif(readmitted, '?'), 'None') AS readmitted)
FROM encounters
