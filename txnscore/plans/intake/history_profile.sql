SELECT
    CASE is_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legit' ELSE 'other' END AS class_name,
    feature,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (value = 0) AS zero_count,
    count(*) FILTER (value < 0) AS negative_count,
    min(value) FILTER (NOT isnan(value)) AS min_value,
    max(value) FILTER (NOT isnan(value)) AS max_value,
    avg(value) FILTER (NOT isnan(value)) AS mean_value,
    stddev_samp(value) FILTER (NOT isnan(value)) AS stddev_value
FROM (SELECT is_fraud, {{numeric_values}} FROM ({{history}}))
GROUP BY ALL
