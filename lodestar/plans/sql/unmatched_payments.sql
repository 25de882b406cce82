SELECT p.payment_id, p.student_id, p.course_id, p.payment_date, p.amount,
    CASE WHEN EXISTS (SELECT 1 FROM enrolments_ok e WHERE e.student_id = p.student_id AND e.course_id = p.course_id)
         THEN 'early' ELSE 'no_enrolment' END AS reason
FROM payments_ok p
WHERE NOT EXISTS (SELECT 1 FROM enrolments_ok e WHERE e.student_id = p.student_id AND e.course_id = p.course_id
                  AND p.payment_date >= e.enrolment_date)
