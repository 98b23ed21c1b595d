SELECT column_name, category AS "mode", n FROM ({{category_vocabulary}}) WHERE is_mode
