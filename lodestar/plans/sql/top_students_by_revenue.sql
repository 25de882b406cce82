, t AS (
    SELECT ds.student_id, ds.full_name, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue
    FROM fact fe JOIN dim_student ds ON fe.student_key = ds.student_key
    GROUP BY ds.student_id, ds.full_name
)
SELECT student_id, full_name, total_revenue, revenue_rank FROM (
    SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank FROM t)
ORDER BY total_revenue DESC, student_id LIMIT 100
