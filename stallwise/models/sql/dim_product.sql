SELECT product_id, coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category,
       product_weight_g, product_photos_qty
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
