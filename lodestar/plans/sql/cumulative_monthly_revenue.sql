, m AS (
    SELECT dd.year, dd.month, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue
    FROM fact fe JOIN dim_date dd ON fe.date_key = dd.date_key GROUP BY dd.year, dd.month
)
SELECT year, month, total_revenue,
    CAST(sum(total_revenue) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22, 2)) AS cumulative_revenue
FROM m ORDER BY year, month
