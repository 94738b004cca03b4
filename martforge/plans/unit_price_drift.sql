-- Per known product: list price, priced lines and lines priced off list.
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
SELECT p.ProductKey, p.UnitPrice AS ListPrice,
       CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(*) FILTER (WHERE p.UnitPrice IS NOT NULL AND l.UnitPrice <> p.UnitPrice) AS BIGINT) AS DriftLines,
       min(l.UnitPrice) AS MinUnitPrice, max(l.UnitPrice) AS MaxUnitPrice
FROM lines l
JOIN dim_product p ON p.ProductKey = l.ProductKey
WHERE l.UnitPrice IS NOT NULL
GROUP BY p.ProductKey, p.UnitPrice
