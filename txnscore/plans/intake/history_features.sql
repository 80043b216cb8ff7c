SELECT row_id, from_to, hour_of_day, is_fraud::DOUBLE AS label FROM ({{history}})
