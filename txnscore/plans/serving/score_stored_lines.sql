WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({{checked_lines}})),
objects AS (SELECT id, line_text AS object FROM numbered WHERE published),
transactions AS ({{json_fields}}),
inputs AS (
    SELECT 'live' AS model_name, * FROM ({{derived_columns}}) WHERE complete AND from_to IS NOT NULL
)
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (NOT published) AS rejected_count,
    count(*) FILTER (published AND fraud_probability IS NULL) AS dropped_count,
    count(fraud_probability) AS scored_count,
    count(*) FILTER (alert) AS alert_count,
    avg(fraud_probability) AS mean_probability
FROM numbered LEFT JOIN ({{forest_scores}}) USING (id)
GROUP BY file_name
