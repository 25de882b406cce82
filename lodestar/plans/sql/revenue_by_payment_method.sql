SELECT p.payment_method, count(DISTINCT p.payment_id) AS payments, CAST(sum(p.amount) AS DECIMAL(22, 2)) AS booked_revenue
FROM enrolments_ok e JOIN payments_ok p
  ON p.student_id = e.student_id AND p.course_id = e.course_id AND p.payment_date >= e.enrolment_date
GROUP BY p.payment_method
