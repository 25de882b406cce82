, semesters AS (
    SELECT student_id, first(semester ORDER BY enrolment_date, semester) AS a, last(semester ORDER BY enrolment_date, semester) AS z
    FROM enrolments_ok GROUP BY student_id
)
SELECT student_id, any_value(full_name), coalesce(sum(payment_amount) FILTER (payment_amount > 0), 0),
    coalesce(sum(payment_amount) FILTER (payment_amount < 0), 0), sum(payment_amount), any_value(a), any_value(z)
FROM fact_rows JOIN dim_student USING (student_key) JOIN semesters USING (student_id)
GROUP BY student_id
