-- Online revenue, buying customers and lines per customer country.
SELECT g.RegionCountryName AS CustomerCountry,
       CAST(round(sum(o.SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(count(DISTINCT o.CustomerKey) AS BIGINT) AS Customers,
       CAST(count(*) AS BIGINT) AS Transactions
FROM fact_online_sales o
LEFT JOIN dim_customer c ON c.CustomerKey = o.CustomerKey
LEFT JOIN dim_geography g ON g.GeographyKey = c.GeographyKey
GROUP BY g.RegionCountryName
