SELECT * RENAME (price AS item_price) FROM raw_order_items
