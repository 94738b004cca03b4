-- Lines, revenue and profit of the sales mart by year and source; a store or customer listed twice counts its lines twice.
WITH lines AS (
    SELECT 'Store' AS SaleSource, DateKey, StoreKey, NULL AS CustomerKey, SalesAmount, TotalCost FROM fact_sales
    UNION ALL
    SELECT 'Online', DateKey, StoreKey, CustomerKey, SalesAmount, TotalCost FROM fact_online_sales
)
SELECT CalendarYear, SaleSource, count(*) AS Lines,
       CAST(round(sum(SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(round(sum(SalesAmount - TotalCost), 2) AS DECIMAL(38, 2)) AS GrossProfit
FROM lines l
LEFT JOIN dim_date d ON l.DateKey = d.Datekey
LEFT JOIN dim_store s ON l.StoreKey = s.StoreKey
LEFT JOIN dim_customer c ON l.CustomerKey = c.CustomerKey
GROUP BY ALL
