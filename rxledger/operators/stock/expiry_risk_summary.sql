SELECT count(*) AS batch_count,
       coalesce(sum(remaining_qty), 0)::BIGINT AS units_at_risk,
       coalesce(sum(remaining_qty * unit_cost), 0) AS value_at_risk
FROM ({{expiring_bookings}})
