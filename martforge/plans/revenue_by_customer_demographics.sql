-- Online revenue, customers and lines per customer education and gender.
SELECT c.Education, c.Gender,
       CAST(round(sum(o.SalesAmount), 2) AS DECIMAL(38, 2)) AS Revenue,
       CAST(count(DISTINCT o.CustomerKey) AS BIGINT) AS Customers,
       CAST(count(*) AS BIGINT) AS Transactions
FROM fact_online_sales o
LEFT JOIN dim_customer c ON c.CustomerKey = o.CustomerKey
GROUP BY c.Education, c.Gender
