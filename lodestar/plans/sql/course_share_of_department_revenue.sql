, c AS (
    SELECT dc.course_id, dc.department, dc.course_code, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue
    FROM fact fe JOIN dim_course dc ON fe.course_key = dc.course_key
    GROUP BY dc.course_id, dc.department, dc.course_code
)
SELECT course_id, department, course_code, total_revenue,
    CAST(sum(total_revenue) OVER (PARTITION BY department) AS DECIMAL(22, 2)) AS department_revenue,
    CASE WHEN sum(total_revenue) OVER (PARTITION BY department) <> 0
         THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER (PARTITION BY department) AS DOUBLE) END AS share
FROM c
