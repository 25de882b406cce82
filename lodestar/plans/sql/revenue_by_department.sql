SELECT dc.department, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue,
    count(DISTINCT fe.enrolment_id) AS enrolments, count(*) AS fact_rows
FROM fact fe JOIN dim_course dc ON fe.course_key = dc.course_key
GROUP BY dc.department
