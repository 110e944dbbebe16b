-- Product dimension.
SELECT p_partkey AS product_id, p_name AS product_name, p_mfgr AS manufacturer, p_type AS product_type,
       p_size AS product_size, p_retailprice AS retail_price
FROM raw_products
