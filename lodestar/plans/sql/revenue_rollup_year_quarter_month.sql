SELECT CASE grouping(dd.year, dd.quarter, dd.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
    dd.year, dd.quarter, dd.month,
    CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue, count(*) AS fact_rows
FROM fact fe JOIN dim_date dd ON fe.date_key = dd.date_key
GROUP BY ROLLUP (dd.year, dd.quarter, dd.month)
