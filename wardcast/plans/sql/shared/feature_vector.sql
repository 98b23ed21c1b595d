CAST([race, gender, age_numeric, {{shared/integer_features}}, a1cresult, insulin, change] AS DOUBLE[])
