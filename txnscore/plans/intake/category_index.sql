WITH observed AS (
    SELECT unnest(['txn_type', 'from_to']) AS feature, unnest([txn_type, from_to]) AS category
    FROM ({{history}})
)
SELECT
    feature,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INTEGER
        AS category_index,
    category,
    count(*) AS row_count
FROM observed
WHERE category IS NOT NULL
GROUP BY feature, category
UNION ALL
SELECT name, count(DISTINCT category)::INTEGER, NULL, count(feature) - count(category)
FROM (VALUES ('txn_type'), ('from_to')) AS features(name) LEFT JOIN observed ON feature = name
GROUP BY name
