-- One row per numeric input of a transaction, as part of a select list.
unnest(range(7))::INTEGER AS slot,
unnest(['step', 'amount', 'old_balance_orig', 'new_balance_orig', 'new_balance_dest',
        'old_balance_dest', 'hour_of_day']) AS feature,
unnest([step, amount, old_balance_orig, new_balance_orig, new_balance_dest, old_balance_dest,
        hour_of_day]::DOUBLE[]) AS value
