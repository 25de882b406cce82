SELECT p.payment_id, p.student_id, p.course_id, p.amount, count(*) AS n_enrolments,
    CAST(p.amount * count(*) AS DECIMAL(22, 2)) AS booked_amount
FROM payments_ok p JOIN enrolments_ok e
  ON p.student_id = e.student_id AND p.course_id = e.course_id AND p.payment_date >= e.enrolment_date
GROUP BY p.payment_id, p.student_id, p.course_id, p.amount
HAVING count(*) >= 2
