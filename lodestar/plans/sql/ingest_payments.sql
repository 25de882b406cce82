SELECT payment_id, student_id, course_id, payment_date, amount, payment_method FROM payments_ok
