, departed AS (
    SELECT student_id FROM students EXCEPT SELECT student_id FROM students_next
), held (table_name, student_id) AS (
    SELECT 'students', student_id FROM students_ok
    UNION ALL SELECT 'enrolments', student_id FROM enrolments_ok
    UNION ALL SELECT 'payments', student_id FROM payments_ok
    UNION ALL SELECT 'quarantine', student_id FROM students WHERE student_id NOT IN (SELECT student_id FROM students_ok)
    UNION ALL SELECT 'quarantine', NULL FROM courses WHERE course_id NOT IN (SELECT course_id FROM courses_ok)
    UNION ALL SELECT 'quarantine', NULL FROM enrolments WHERE enrolment_id NOT IN (SELECT enrolment_id FROM enrolments_ok)
    UNION ALL SELECT 'quarantine', NULL FROM payments WHERE payment_id NOT IN (SELECT payment_id FROM payments_ok)
)
SELECT table_name, count(d.student_id), 0, count(*) - count(d.student_id) FROM held LEFT JOIN departed d USING (student_id) GROUP BY table_name
UNION ALL SELECT 'dim_student', 0, count(d.student_id), count(*) FROM students_ok LEFT JOIN departed d USING (student_id)
