CASE WHEN regexp_full_match(record, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
    CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
] END
