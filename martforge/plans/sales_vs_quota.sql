-- Revenue against quota by store, channel, month and scenario.
WITH lines AS (
    SELECT StoreKey, DateKey, COALESCE(ChannelName, 'Online') AS ChannelName, SalesAmount
    FROM fact_sales s LEFT JOIN dim_channel c ON s.channelKey = c.ChannelKey
    UNION ALL
    SELECT StoreKey, DateKey, 'Online', SalesAmount FROM fact_online_sales
),
actual AS (
    SELECT StoreKey, ChannelName, CalendarYear, MonthNumber AS CalendarMonth, sum(SalesAmount) AS revenue
    FROM lines l LEFT JOIN dim_date d ON l.DateKey = d.Datekey
    GROUP BY ALL
),
target AS (
    SELECT StoreKey, COALESCE(ChannelName, 'Online') AS ChannelName, CalendarYear, MonthNumber AS CalendarMonth,
           ScenarioKey, sum(SalesAmountQuota) AS quota
    FROM fact_sales_quota q
    LEFT JOIN dim_channel c ON q.ChannelKey = c.ChannelKey
    LEFT JOIN dim_date d ON q.DateKey = d.Datekey
    GROUP BY ALL
),
compared AS (
    SELECT t.StoreKey, t.ChannelName, t.CalendarYear, t.CalendarMonth, ScenarioKey, COALESCE(revenue, 0) AS revenue, quota
    FROM target t LEFT JOIN actual a
      ON t.StoreKey = a.StoreKey AND t.ChannelName = a.ChannelName
     AND t.CalendarYear IS NOT DISTINCT FROM a.CalendarYear AND t.CalendarMonth IS NOT DISTINCT FROM a.CalendarMonth
    UNION ALL
    SELECT StoreKey, ChannelName, CalendarYear, CalendarMonth, NULL, revenue, NULL
    FROM actual a
    WHERE NOT EXISTS (
        SELECT 1 FROM target t
        WHERE t.StoreKey = a.StoreKey AND t.ChannelName = a.ChannelName
          AND t.CalendarYear IS NOT DISTINCT FROM a.CalendarYear AND t.CalendarMonth IS NOT DISTINCT FROM a.CalendarMonth
    )
),
whole AS (
    SELECT *, CAST(revenue * 10000 AS HUGEINT) AS r, CAST(quota * 10000 AS HUGEINT) AS q FROM compared
)
SELECT StoreKey, ChannelName, CalendarYear, CalendarMonth, ScenarioKey,
       CAST(round(revenue, 2) AS DECIMAL(38, 2)) AS Revenue, CAST(round(quota, 2) AS DECIMAL(38, 2)) AS Quota,
       CASE WHEN q > 0 THEN
           CAST(CAST(sign(r) * ((20000 * abs(r) + q) // (2 * q)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
       END AS AttainmentPct
FROM whole
