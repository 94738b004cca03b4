-- Online sales between the countries of customers and of stores.
SELECT cg.RegionCountryName AS CustomerCountry, sg.RegionCountryName AS StoreCountry, count(*) AS Lines,
       CAST(sum(SalesAmount - COALESCE(ReturnAmount, 0)) AS DECIMAL(38, 4)) AS NetSales
FROM fact_online_sales f
LEFT JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
LEFT JOIN dim_geography cg ON cg.GeographyKey = c.GeographyKey
LEFT JOIN dim_store s ON s.StoreKey = f.StoreKey
LEFT JOIN dim_geography sg ON sg.GeographyKey = s.GeographyKey
GROUP BY ALL
