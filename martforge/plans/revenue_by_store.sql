-- Revenue, profit, units and lines per selling store.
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
SELECT StoreKey, CAST(round(sum(SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue, CAST(round(sum(SalesAmount - TotalCost), 2) AS DECIMAL(38, 2)) AS GrossProfit, CAST(sum(SalesQuantity) AS BIGINT) AS UnitsSold,
       CAST(count(*) AS BIGINT) AS Transactions,
       CAST(count(*) FILTER (WHERE SaleSource = 'Store') AS BIGINT) AS StoreLines,
       CAST(count(*) FILTER (WHERE SaleSource = 'Online') AS BIGINT) AS OnlineLines
FROM lines
GROUP BY StoreKey
