-- Lines, products and revenue by the level where the product hierarchy breaks.
WITH lines AS (
    SELECT 'Store' AS SaleSource, SalesKey AS SaleKey, DateKey,
           CAST(COALESCE(channelKey, -1) AS INTEGER) AS ChannelKey,
           StoreKey, ProductKey, PromotionKey, CurrencyKey,
           CAST(NULL AS BIGINT) AS CustomerKey, CAST(NULL AS VARCHAR) AS SalesOrderNumber,
           CAST(NULL AS INTEGER) AS SalesOrderLineNumber,
           SalesQuantity, SalesAmount, ReturnQuantity, ReturnAmount,
           DiscountQuantity, DiscountAmount, TotalCost, UnitCost, UnitPrice
    FROM fact_sales
    UNION ALL
    SELECT 'Online', OnlineSalesKey, DateKey, -1,
           StoreKey, ProductKey, PromotionKey, CurrencyKey,
           CustomerKey, SalesOrderNumber, SalesOrderLineNumber,
           SalesQuantity, SalesAmount, ReturnQuantity, ReturnAmount,
           DiscountQuantity, DiscountAmount, TotalCost, UnitCost, UnitPrice
    FROM fact_online_sales
)
SELECT CASE
           WHEN p.ProductKey IS NULL THEN 'product'
           WHEN sc.ProductSubcategoryKey IS NULL THEN 'subcategory'
           WHEN pc.ProductCategoryKey IS NULL THEN 'category'
           ELSE 'none'
       END AS BreakLevel,
       CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT l.ProductKey) AS BIGINT) AS Products,
       CAST(round(sum(l.SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue
FROM lines l
LEFT JOIN dim_product p ON p.ProductKey = l.ProductKey
LEFT JOIN dim_product_subcategory sc ON sc.ProductSubcategoryKey = p.ProductSubcategoryKey
LEFT JOIN dim_product_category pc ON pc.ProductCategoryKey = sc.ProductCategoryKey
GROUP BY 1
