list_count([age_numeric, {{shared/integer_features}}]) = 11
