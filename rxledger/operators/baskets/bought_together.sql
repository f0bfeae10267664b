SELECT medicine_id,
       (row_number() OVER (PARTITION BY medicine_id ORDER BY similarity DESC, partner_id))::INTEGER
       AS partner_rank,
       partner_id,
       shared_baskets,
       similarity
FROM ({{medicine_partners}})
QUALIFY partner_rank <= 5
