-- Revenue per calendar year and month.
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
enriched AS (
    SELECT l.*, d.CalendarYear, d.MonthNumber AS CalendarMonth,
           CASE WHEN SalesAmount > 0 THEN
               sign(SalesAmount - TotalCost)
               * ((2 * abs(CAST((SalesAmount - TotalCost) * 10000 AS HUGEINT)) * 10000 + CAST(SalesAmount * 10000 AS HUGEINT))
                  // (2 * CAST(SalesAmount * 10000 AS HUGEINT)))
           END AS mh
    FROM lines l
    LEFT JOIN dim_date d ON d.Datekey = l.DateKey
)
SELECT CalendarYear, CalendarMonth,
       CAST(CalendarYear AS VARCHAR) || '-' || lpad(CAST(CalendarMonth AS VARCHAR), 2, '0') AS YearMonth,
       CAST(round(sum(SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue
FROM enriched
GROUP BY CalendarYear, CalendarMonth
ORDER BY CalendarYear NULLS LAST, CalendarMonth NULLS LAST
