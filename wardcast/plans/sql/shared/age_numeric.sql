5 + TRY_CAST(regexp_extract(
    regexp_replace(
        split_part(translate(trim(age, '[]()'), ')]', ''), '-', 1),
        {{shared/outer_white_space}}, '', 'g'),
    '^\+?([0-9]{1,9})$', 1) AS INTEGER)
