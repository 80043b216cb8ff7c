-- The features and row kinds of the relation "transactions".
SELECT
    *,
    (SELECT min(pair)
     FROM unnest(['CC', 'CM', 'MC', 'MM']) AS pairs(pair)
     WHERE contains(name_orig, pair[1]) AND contains(name_dest, pair[2])) AS from_to,
    step % 24 AS hour_of_day,
    floor(step / 24)::INTEGER AS day_no,
    coalesce(
        step IS NOT NULL AND NOT isnan(amount)
        AND NOT isnan(old_balance_orig) AND NOT isnan(new_balance_orig)
        AND NOT isnan(old_balance_dest) AND NOT isnan(new_balance_dest),
        false
    ) AS complete
FROM transactions
