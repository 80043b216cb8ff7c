-- A transaction's unscaled vector under the labels "types" and "pairs".
[step, amount, old_balance_orig, new_balance_orig, new_balance_dest, old_balance_dest,
 hour_of_day]::DOUBLE[]
|| list_transform(types, lambda known: (known IS NOT DISTINCT FROM txn_type)::DOUBLE)
|| list_transform(pairs, lambda known: (known IS NOT DISTINCT FROM from_to)::DOUBLE)
