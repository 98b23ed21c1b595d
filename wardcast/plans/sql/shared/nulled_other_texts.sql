nullif(nullif(diag_1, '?'), 'None') AS diag_1,
nullif(nullif(diag_2, '?'), 'None') AS diag_2,
nullif(nullif(diag_3, '?'), 'None') AS diag_3,
nullif(nullif(metformin, '?'), 'None') AS metformin,
nullif(nullif(glipizide, '?'), 'None') AS glipizide,
nullif(nullif(acarbose, '?'), 'None') AS acarbose,
nullif(nullif(remarks, '?'), 'None') AS remarks
