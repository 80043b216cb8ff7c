WITH ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY round(fraud_probability, 9) DESC, row_id) AS rank,
        count(*) OVER () AS n
    FROM ({{live_history_scores}})
    WHERE usable
),
percentiles AS (
    SELECT
        ((rank - 1) * 100 // n + 1)::INTEGER AS percentile_no,
        count(*) AS row_count,
        count(*) FILTER (is_fraud = 1) AS fraud_rows,
        min(fraud_probability) AS min_probability
    FROM ranked
    GROUP BY ALL
)
SELECT
    *,
    sum(fraud_rows) OVER so_far / nullif(sum(fraud_rows) OVER (), 0) AS cumulative_recall,
    cumulative_recall / (sum(row_count) OVER so_far / sum(row_count) OVER ()) AS cumulative_lift
FROM percentiles
WINDOW so_far AS (ORDER BY percentile_no)
