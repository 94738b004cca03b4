-- Products ranked by revenue with cumulative percent of total revenue.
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
    SELECT ProductKey, sum(SalesAmount) AS rev FROM lines GROUP BY ProductKey
),
ranked AS (
    SELECT ProductKey, rev,
           row_number() OVER (ORDER BY rev DESC, ProductKey NULLS LAST) AS rnk,
           CAST(sum(rev) OVER (ORDER BY rev DESC, ProductKey NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 10000 AS HUGEINT) AS cum4,
           CAST(sum(rev) OVER () * 10000 AS HUGEINT) AS t4
    FROM per
)
SELECT ProductKey, CAST(round(rev, 2) AS DECIMAL(38, 2)) AS Revenue, CAST(rnk AS INTEGER) AS Rank,
       CASE WHEN t4 <> 0 THEN
           CAST(CAST(sign(cum4) * sign(t4) * ((2 * abs(cum4) * 10000 + abs(t4)) // (2 * abs(t4))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
       END AS CumSharePct
FROM ranked
