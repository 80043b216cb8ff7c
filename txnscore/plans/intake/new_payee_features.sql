WITH earlier AS (
    SELECT
        own.row_id,
        count(past.row_id) AS earlier_count,
        coalesce(sum(past.amount) FILTER (NOT isnan(past.amount)), 0) AS earlier_amount,
        min(own.step::BIGINT - past.step) AS hours_since_last
    FROM txn_history AS own
    LEFT JOIN txn_history AS past
        ON past.name_orig = own.name_orig
        AND past.name_dest = own.name_dest
        AND past.step < own.step
    WHERE own.step IS NOT NULL AND own.name_orig IS NOT NULL AND own.name_dest IS NOT NULL
    GROUP BY own.row_id
)
SELECT row_id, earlier_count, earlier_amount, hours_since_last
FROM txn_history LEFT JOIN earlier USING (row_id)
