-- Each channel's revenue and percent of total revenue.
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
),
per AS (
    SELECT COALESCE(ch.ChannelName, 'Online') AS ChannelName,
           sum(l.SalesAmount) AS rev, CAST(sum(l.SalesAmount) * 10000 AS HUGEINT) AS rev4
    FROM lines l
    LEFT JOIN dim_channel ch ON ch.ChannelKey = l.ChannelKey
    GROUP BY 1
),
tot AS (SELECT sum(rev4) AS t4 FROM per)
SELECT ChannelName, CAST(round(rev, 2) AS DECIMAL(38, 2)) AS Revenue,
       CASE WHEN t4 <> 0 THEN CAST(CAST(sign(rev4) * sign(t4) * ((2 * abs(rev4) * 1000 + abs(t4)) // (2 * abs(t4))) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1)) END AS SharePct
FROM per, tot
