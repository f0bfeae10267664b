SELECT min(sale_datetime) AS first_sale, max(sale_datetime) AS last_sale FROM pharmacy_sale
