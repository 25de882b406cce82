SELECT 'oltp', 'students', count(*), 0, NULL FROM students_ok
UNION ALL SELECT 'oltp', 'courses', count(*), 0, NULL FROM courses_ok
UNION ALL SELECT 'oltp', 'enrolments', count(*), 0, NULL FROM enrolments_ok
UNION ALL SELECT 'oltp', 'payments', count(*), 0, NULL FROM payments_ok
UNION ALL SELECT 'dw', 'dim_date', count(*), count(*), NULL FROM dim_date
UNION ALL SELECT 'dw', 'dim_student', count(*), count(*), count(*) + 1 FROM dim_student
UNION ALL SELECT 'dw', 'dim_course', count(*), count(*), count(*) + 1 FROM dim_course
UNION ALL SELECT 'dw', 'fact_enrolments', count(*), 0, 1 FROM fact_rows
