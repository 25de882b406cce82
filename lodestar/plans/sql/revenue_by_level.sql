SELECT dc.level, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue,
    count(DISTINCT fe.enrolment_id) AS enrolments,
    CAST(sum(fe.payment_amount) AS DOUBLE) / count(DISTINCT fe.enrolment_id) AS revenue_per_enrolment
FROM fact fe JOIN dim_course dc ON fe.course_key = dc.course_key
GROUP BY dc.level
