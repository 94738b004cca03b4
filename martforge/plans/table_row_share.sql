-- Each non-empty table's percent of all warehouse rows, flagging fact tables.
WITH counts AS (
    SELECT 'dim_channel' AS table_name, count(*) AS rows FROM dim_channel
    UNION ALL
    SELECT 'dim_currency' AS table_name, count(*) AS rows FROM dim_currency
    UNION ALL
    SELECT 'dim_customer' AS table_name, count(*) AS rows FROM dim_customer
    UNION ALL
    SELECT 'dim_date' AS table_name, count(*) AS rows FROM dim_date
    UNION ALL
    SELECT 'dim_geography' AS table_name, count(*) AS rows FROM dim_geography
    UNION ALL
    SELECT 'dim_product' AS table_name, count(*) AS rows FROM dim_product
    UNION ALL
    SELECT 'dim_product_category' AS table_name, count(*) AS rows FROM dim_product_category
    UNION ALL
    SELECT 'dim_product_subcategory' AS table_name, count(*) AS rows FROM dim_product_subcategory
    UNION ALL
    SELECT 'dim_promotion' AS table_name, count(*) AS rows FROM dim_promotion
    UNION ALL
    SELECT 'dim_store' AS table_name, count(*) AS rows FROM dim_store
    UNION ALL
    SELECT 'fact_online_sales' AS table_name, count(*) AS rows FROM fact_online_sales
    UNION ALL
    SELECT 'fact_sales' AS table_name, count(*) AS rows FROM fact_sales
),
total AS (SELECT sum(rows) AS t FROM counts)
SELECT table_name, CAST(rows AS BIGINT) AS rows,
       CAST(round_even(CAST(rows AS DECIMAL(38, 6)) * 100 / t, 1) AS DOUBLE) AS pct_of_rows,
       contains(lower(table_name), 'fact') AS is_fact
FROM counts, total
WHERE rows > 0
ORDER BY rows DESC
