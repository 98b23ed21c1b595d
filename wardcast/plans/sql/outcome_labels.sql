SELECT readmitted, {{shared/label}} AS label, count(*) AS n FROM encounters GROUP BY readmitted
