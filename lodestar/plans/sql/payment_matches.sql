SELECT e.enrolment_id, p.payment_id, e.student_id, e.course_id, e.enrolment_date, p.payment_date, p.amount,
    CAST(p.payment_date - e.enrolment_date AS INTEGER) AS days_after
FROM enrolments_ok e JOIN payments_ok p
  ON p.student_id = e.student_id AND p.course_id = e.course_id AND p.payment_date >= e.enrolment_date
