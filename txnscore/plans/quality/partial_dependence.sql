WITH grid AS (
    SELECT 'amount' AS feature, unnest([10, 100, 1000, 10000, 100000]) AS grid_value
    UNION ALL
    SELECT 'hour_of_day', unnest([0, 4, 8, 12, 16, 20])
),
inputs AS MATERIALIZED (
    SELECT
        row_number() OVER () AS id,
        'live' AS model_name,
        * REPLACE (
            if(feature = 'amount', grid_value, amount) AS amount,
            if(feature = 'hour_of_day', grid_value, hour_of_day) AS hour_of_day
        )
    FROM ({{history}}), grid
    WHERE complete
)
SELECT
    feature,
    grid_value,
    count(row_id) AS row_count,
    avg(fraud_probability) AS mean_probability,
    avg(fraud_prediction) AS alert_rate
FROM grid LEFT JOIN ({{forest_scores}}) USING (feature, grid_value)
GROUP BY ALL
