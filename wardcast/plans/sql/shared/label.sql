CAST(coalesce(regexp_replace(readmitted, {{shared/outer_white_space}}, '', 'g') = '<30', false) AS INTEGER)
