SELECT
    grouping(txn_type, from_to, hour_of_day)::INTEGER AS rolled_up,
    txn_type,
    from_to,
    hour_of_day,
    count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    avg(is_fraud) AS fraud_rate,
    coalesce(sum(amount) FILTER (is_fraud = 1 AND NOT isnan(amount)), 0) AS fraud_amount
FROM ({{history}})
WHERE is_fraud IN (0, 1)
GROUP BY CUBE (txn_type, from_to, hour_of_day)
HAVING count(*) > 0
