SELECT e.enrolment_id, e.semester, min(p.payment_date) AS first_payment_date,
    CAST(min(p.payment_date) - e.enrolment_date AS INTEGER) AS days_to_first_payment
FROM enrolments_ok e JOIN payments_ok p
  ON p.student_id = e.student_id AND p.course_id = e.course_id AND p.payment_date >= e.enrolment_date
GROUP BY e.enrolment_id, e.semester, e.enrolment_date
