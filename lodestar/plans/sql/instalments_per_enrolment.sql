SELECT n_payments, count(*) AS enrolments, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
FROM (
    SELECT e.enrolment_id, count(p.payment_id) AS n_payments, coalesce(sum(p.amount), 0) AS amount
    FROM enrolments_ok e LEFT JOIN payments_ok p
      ON p.student_id = e.student_id AND p.course_id = e.course_id AND p.payment_date >= e.enrolment_date
    GROUP BY e.enrolment_id)
GROUP BY n_payments
