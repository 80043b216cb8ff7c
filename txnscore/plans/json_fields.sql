-- The ten fields of the relation "objects" (id, object). The last of a repeated key wins.
WITH members AS (
    SELECT
        objects.id,
        member.key,
        member.value ->> '$' AS text,
        CASE WHEN member.type IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS INTEGER) END AS whole,
        CASE
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR text IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(text AS DOUBLE)
        END AS number
    FROM objects, json_each(objects.object) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY objects.id, member.key)
)
SELECT
    id,
    max(whole) FILTER (key = 'step') AS step,
    max(text) FILTER (key = 'type') AS txn_type,
    max(number) FILTER (key = 'amount') AS amount,
    max(text) FILTER (key = 'nameOrig') AS name_orig,
    max(number) FILTER (key = 'oldbalanceOrg') AS old_balance_orig,
    max(number) FILTER (key = 'newbalanceOrig') AS new_balance_orig,
    max(text) FILTER (key = 'nameDest') AS name_dest,
    max(number) FILTER (key = 'oldbalanceDest') AS old_balance_dest,
    max(number) FILTER (key = 'newbalanceDest') AS new_balance_dest,
    max(whole) FILTER (key = 'isFlaggedFraud') AS is_flagged_fraud
FROM objects LEFT JOIN members USING (id)
GROUP BY id
