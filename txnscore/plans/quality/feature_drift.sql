WITH compared AS (
    SELECT * FROM ({{history}}) UNION ALL BY NAME SELECT * FROM ({{messages}})
),
scorable_rows AS (SELECT * FROM compared WHERE complete AND from_to IS NOT NULL),
money AS (
    SELECT * FROM (SELECT log_date, {{numeric_values}} FROM scorable_rows)
    WHERE slot BETWEEN 1 AND 5
),
deciles AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) AS ordered
        FROM money
        WHERE log_date IS NULL
        GROUP BY feature
    )
),
binned AS (
    SELECT log_date, feature, len([edge FOR edge IN edges IF edge < value])::VARCHAR AS bin
    FROM money LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT
        log_date,
        unnest(['hour_of_day', 'txn_type', 'from_to']),
        unnest([hour_of_day::VARCHAR, txn_type, from_to])
    FROM scorable_rows
),
counts AS (SELECT *, count(*) AS n FROM binned GROUP BY ALL),
pairs AS (
    SELECT
        days.log_date,
        feature,
        sum(if(counts.log_date IS NULL, n, 0)) AS past,
        sum(if(counts.log_date IS NULL, 0, n)) AS present
    FROM (SELECT DISTINCT log_date FROM counts WHERE log_date IS NOT NULL) AS days
    JOIN counts ON coalesce(counts.log_date = days.log_date, true)
    GROUP BY days.log_date, feature, bin
),
shares AS (
    SELECT
        *,
        greatest(past / nullif(sum(past) OVER bins, 0), 0.0001) AS h,
        greatest(present / sum(present) OVER bins, 0.0001) AS m
    FROM pairs
    WINDOW bins AS (PARTITION BY log_date, feature)
)
SELECT
    log_date,
    feature,
    sum(present)::BIGINT AS message_count,
    if(sum(past) > 0, sum((m - h) * ln(m / h)), NULL) AS stability_index
FROM shares
GROUP BY log_date, feature
