SELECT (floor(2 * 6371 * asin(sqrt(
           sin(radians(home.lat - shop.lat) / 2) ** 2
           + cos(radians(shop.lat)) * cos(radians(home.lat)) * sin(radians(home.lng - shop.lng) / 2) ** 2
       )) / 250) * 250)::INTEGER AS band_start_km,
       count(*) AS item_count, count(DISTINCT order_id) AS orders, avg(delivery_days) AS avg_delivery_days,
       avg(freight_value)::DOUBLE AS avg_freight_value, avg(review_score) AS avg_review_score
FROM delivered_sales
LEFT JOIN raw_sellers ON seller_id = merchant_id
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN zip_locations AS shop ON shop.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN zip_locations AS home ON home.zip_code_prefix = customer_zip_code_prefix
GROUP BY ALL
