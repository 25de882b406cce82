, times AS (
    SELECT p.payment_id, any_value(p.payment_date) AS d, any_value(p.amount) AS amount, count(e.enrolment_id) AS n
    FROM payments_ok p LEFT JOIN enrolments_ok e
        ON e.student_id = p.student_id AND e.course_id = p.course_id AND e.enrolment_date <= p.payment_date
    GROUP BY p.payment_id
)
SELECT year(d), month(d), sum(amount), coalesce(sum(amount) FILTER (n = 0), 0),
    coalesce(sum(amount * (n - 1)) FILTER (n > 1), 0), sum(amount * n)
FROM times GROUP BY ALL
