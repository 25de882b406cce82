SELECT ds.country, CAST(sum(fe.payment_amount) AS DECIMAL(22, 2)) AS total_revenue,
    count(DISTINCT fe.student_key) AS students, count(DISTINCT fe.enrolment_id) AS enrolments
FROM fact fe JOIN dim_student ds ON fe.student_key = ds.student_key
GROUP BY ds.country
