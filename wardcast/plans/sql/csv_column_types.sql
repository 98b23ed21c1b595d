SELECT source_id, col_position, column_name,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *'))
            AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'long'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
            THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_values
FROM ({{canonical_headers}}) LEFT JOIN ({{shared/export_cells}}) USING (source_id, col_position, column_name)
GROUP BY source_id, col_position, column_name
