, counts AS (
    SELECT 'students' AS table_name, count(*) AS rows_read,
        count(*) FILTER (WHERE student_id IN (SELECT student_id FROM students_ok)) AS rows_ok,
        (SELECT count(*) FROM students_ok) AS rows_loaded
    FROM students
    UNION ALL
    SELECT 'courses', count(*), count(*) FILTER (WHERE course_id IN (SELECT course_id FROM courses_ok)),
        (SELECT count(*) FROM courses_ok)
    FROM courses
    UNION ALL
    SELECT 'enrolments', count(*), count(*) FILTER (WHERE enrolment_id IN (SELECT enrolment_id FROM enrolments_ok)),
        (SELECT count(*) FROM enrolments_ok)
    FROM enrolments
    UNION ALL
    SELECT 'payments', count(*), count(*) FILTER (WHERE payment_id IN (SELECT payment_id FROM payments_ok)),
        (SELECT count(*) FROM payments_ok)
    FROM payments
)
SELECT table_name, rows_read, rows_loaded, rows_ok - rows_loaded AS rows_collapsed, rows_read - rows_ok AS rows_rejected
FROM counts
