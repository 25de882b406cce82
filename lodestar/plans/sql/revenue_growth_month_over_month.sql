, m AS (
    SELECT dd.year, dd.month, dd.year * 12 + dd.month - 1 AS mi, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue
    FROM fact fe JOIN dim_date dd ON fe.date_key = dd.date_key GROUP BY dd.year, dd.month
)
SELECT a.year, a.month, a.total_revenue, b.total_revenue AS previous_revenue,
    CASE WHEN b.total_revenue <> 0 THEN CAST((a.total_revenue - b.total_revenue) AS DOUBLE) / CAST(b.total_revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.mi = a.mi - 1
ORDER BY a.year, a.month
