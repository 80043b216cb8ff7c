SELECT
    bin_no::INTEGER AS bin_no,
    count(row_id) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    avg(fraud_probability) AS mean_probability,
    avg(is_fraud) AS fraud_rate,
    avg((fraud_probability - is_fraud) ** 2) AS brier_score
FROM range(10) AS bins(bin_no)
LEFT JOIN ({{live_history_scores}}) ON usable AND bin_no = least(floor(10 * fraud_probability), 9)
GROUP BY bin_no
