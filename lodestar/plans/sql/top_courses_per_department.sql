, c AS (
    SELECT dc.course_id, dc.department, dc.course_code, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue
    FROM fact fe JOIN dim_course dc ON fe.course_key = dc.course_key
    GROUP BY dc.course_id, dc.department, dc.course_code
), r AS (
    SELECT *, row_number() OVER (PARTITION BY department ORDER BY total_revenue DESC, course_id) AS n,
        CAST(rank() OVER (PARTITION BY department ORDER BY total_revenue DESC) AS BIGINT) AS rank_in_department
    FROM c
)
SELECT department, course_id, course_code, total_revenue, rank_in_department FROM r WHERE n <= 3
