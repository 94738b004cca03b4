-- Monthly revenue and lines per channel.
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
SELECT CAST(d.CalendarYear AS VARCHAR) || '-' || lpad(CAST(d.MonthNumber AS VARCHAR), 2, '0') AS YearMonth,
       COALESCE(ch.ChannelName, 'Online') AS ChannelName,
       CAST(round(sum(l.SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(count(*) AS BIGINT) AS Transactions
FROM lines l
LEFT JOIN dim_date d ON d.Datekey = l.DateKey
LEFT JOIN dim_channel ch ON ch.ChannelKey = l.ChannelKey
GROUP BY 1, 2
