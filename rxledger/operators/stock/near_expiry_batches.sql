SELECT * EXCLUDE (unit_cost) FROM ({{expiring_bookings}}) ORDER BY expiry_date
