SELECT customer_id,
       coalesce(age, avg(age) OVER (), 0)::DOUBLE AS age,
       coalesce(distance_km::DOUBLE, avg(distance_km) OVER (), 0)::DOUBLE AS distance_km,
       (dense_rank() OVER (ORDER BY home_area NULLS LAST) - 1)::INTEGER AS home_area_code,
       (dense_rank() OVER (ORDER BY signup_channel NULLS LAST) - 1)::INTEGER AS signup_channel_code
FROM customer_profile
