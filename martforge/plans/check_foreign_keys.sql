-- Child rows whose non-NULL foreign key matches no parent key, per declared reference.
SELECT 'fact_sales' AS child_table, 'channelKey' AS child_column, 'dim_channel' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_sales ch WHERE ch.channelKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_channel pa WHERE pa.ChannelKey = ch.channelKey)
UNION ALL
SELECT 'fact_sales' AS child_table, 'CurrencyKey' AS child_column, 'dim_currency' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_sales ch WHERE ch.CurrencyKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_currency pa WHERE pa.CurrencyKey = ch.CurrencyKey)
UNION ALL
SELECT 'fact_sales' AS child_table, 'DateKey' AS child_column, 'dim_date' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_sales ch WHERE ch.DateKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date pa WHERE pa.Datekey = ch.DateKey)
UNION ALL
SELECT 'fact_sales' AS child_table, 'ProductKey' AS child_column, 'dim_product' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_sales ch WHERE ch.ProductKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product pa WHERE pa.ProductKey = ch.ProductKey)
UNION ALL
SELECT 'fact_sales' AS child_table, 'PromotionKey' AS child_column, 'dim_promotion' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_sales ch WHERE ch.PromotionKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_promotion pa WHERE pa.PromotionKey = ch.PromotionKey)
UNION ALL
SELECT 'fact_sales' AS child_table, 'StoreKey' AS child_column, 'dim_store' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_sales ch WHERE ch.StoreKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store pa WHERE pa.StoreKey = ch.StoreKey)
UNION ALL
SELECT 'fact_online_sales' AS child_table, 'CurrencyKey' AS child_column, 'dim_currency' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_online_sales ch WHERE ch.CurrencyKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_currency pa WHERE pa.CurrencyKey = ch.CurrencyKey)
UNION ALL
SELECT 'fact_online_sales' AS child_table, 'CustomerKey' AS child_column, 'dim_customer' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_online_sales ch WHERE ch.CustomerKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer pa WHERE pa.CustomerKey = ch.CustomerKey)
UNION ALL
SELECT 'fact_online_sales' AS child_table, 'DateKey' AS child_column, 'dim_date' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_online_sales ch WHERE ch.DateKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date pa WHERE pa.Datekey = ch.DateKey)
UNION ALL
SELECT 'fact_online_sales' AS child_table, 'ProductKey' AS child_column, 'dim_product' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_online_sales ch WHERE ch.ProductKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product pa WHERE pa.ProductKey = ch.ProductKey)
UNION ALL
SELECT 'fact_online_sales' AS child_table, 'PromotionKey' AS child_column, 'dim_promotion' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_online_sales ch WHERE ch.PromotionKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_promotion pa WHERE pa.PromotionKey = ch.PromotionKey)
UNION ALL
SELECT 'fact_online_sales' AS child_table, 'StoreKey' AS child_column, 'dim_store' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM fact_online_sales ch WHERE ch.StoreKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store pa WHERE pa.StoreKey = ch.StoreKey)
UNION ALL
SELECT 'dim_store' AS child_table, 'GeographyKey' AS child_column, 'dim_geography' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM dim_store ch WHERE ch.GeographyKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_geography pa WHERE pa.GeographyKey = ch.GeographyKey)
UNION ALL
SELECT 'dim_customer' AS child_table, 'GeographyKey' AS child_column, 'dim_geography' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM dim_customer ch WHERE ch.GeographyKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_geography pa WHERE pa.GeographyKey = ch.GeographyKey)
UNION ALL
SELECT 'dim_product' AS child_table, 'ProductSubcategoryKey' AS child_column, 'dim_product_subcategory' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM dim_product ch WHERE ch.ProductSubcategoryKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product_subcategory pa WHERE pa.ProductSubcategoryKey = ch.ProductSubcategoryKey)
UNION ALL
SELECT 'dim_product_subcategory' AS child_table, 'ProductCategoryKey' AS child_column, 'dim_product_category' AS parent_table, CAST(count(*) AS BIGINT) AS orphans FROM dim_product_subcategory ch WHERE ch.ProductCategoryKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product_category pa WHERE pa.ProductCategoryKey = ch.ProductCategoryKey)
