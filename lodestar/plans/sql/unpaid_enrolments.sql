SELECT e.enrolment_id, e.student_id, e.course_id, e.enrolment_date, e.semester, e.status,
    EXISTS (SELECT 1 FROM payments_ok p WHERE p.student_id = e.student_id AND p.course_id = e.course_id
            AND p.payment_date < e.enrolment_date) AS paid_early
FROM enrolments_ok e
WHERE NOT EXISTS (SELECT 1 FROM payments_ok p WHERE p.student_id = e.student_id AND p.course_id = e.course_id
                  AND p.payment_date >= e.enrolment_date)
