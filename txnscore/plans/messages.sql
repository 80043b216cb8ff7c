-- Every archived message with its decoded fields and features.
WITH objects AS (
    SELECT
        msg_id AS id,
        list_filter(
            [text, replace(text, '''', '"'), regexp_extract(text, '^[^}]*}')],
            lambda reading: regexp_matches(reading, '^\s*\{') AND json_valid(reading)
        )[1] AS object
    FROM (SELECT msg_id, try(decode(payload)) AS text FROM raw_transactions)
),
transactions AS (
    SELECT *, (logged_at AT TIME ZONE 'UTC')::DATE AS log_date
    FROM raw_transactions JOIN ({{json_fields}}) ON id = msg_id
)
SELECT * EXCLUDE (id), complete AND from_to IS NOT NULL AS scorable
FROM ({{derived_columns}})
