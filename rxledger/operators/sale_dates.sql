SELECT sale_id, min(sale_datetime)::DATE AS sale_date FROM pharmacy_sale GROUP BY sale_id
