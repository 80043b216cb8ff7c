-- The four outcome counts of a group of scored rows.
count(*) FILTER (is_fraud = 1 AND alert) AS tp,
count(*) FILTER (is_fraud = 0 AND alert) AS fp,
count(*) FILTER (is_fraud = 0 AND NOT alert) AS tn,
count(*) FILTER (is_fraud = 1 AND NOT alert) AS fn
