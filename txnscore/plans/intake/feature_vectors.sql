SELECT row_id, (position - 1)::INTEGER AS slot, slot_value, len(vector)::INTEGER AS slot_count
FROM
    (SELECT row_id, {{history_vector}} AS vector
     FROM ({{history}}), ({{history_labels}})
     WHERE complete),
    unnest(vector) WITH ORDINALITY AS entries(slot_value, position)
WHERE slot_value <> 0
