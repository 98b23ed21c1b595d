nullif(nullif(race, '?'), 'None') AS race,
nullif(nullif(gender, '?'), 'None') AS gender,
nullif(nullif(age, '?'), 'None') AS age,
nullif(nullif(a1cresult, '?'), 'None') AS a1cresult,
nullif(nullif(insulin, '?'), 'None') AS insulin,
nullif(nullif(change, '?'), 'None') AS change
