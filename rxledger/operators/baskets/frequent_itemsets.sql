SELECT DISTINCT array_to_string(ids, ',') AS items, len(ids)::INTEGER AS item_count,
       basket_count, support
FROM ({{frequent_set_occurrences}})
