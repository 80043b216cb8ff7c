-- The history's type and pair labels, in index order.
SELECT
    coalesce(list(category ORDER BY category_index) FILTER (feature = 'txn_type'), []) AS types,
    coalesce(list(category ORDER BY category_index) FILTER (feature = 'from_to'), []) AS pairs
FROM ({{category_index}})
WHERE category IS NOT NULL
