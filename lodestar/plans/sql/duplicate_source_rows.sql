WITH v AS (
    SELECT 'students' AS table_name, student_id AS source_key, count(*) AS n_rows,
        count(DISTINCT (student_id, first_name, last_name, date_of_birth, gender, country)) AS n_versions
    FROM students GROUP BY student_id
    UNION ALL
    SELECT 'students_next', student_id, count(*),
        count(DISTINCT (student_id, first_name, last_name, date_of_birth, gender, country))
    FROM students_next GROUP BY student_id
    UNION ALL
    SELECT 'courses', course_id, count(*),
        count(DISTINCT (course_id, course_code, course_name, department, credit_points, level))
    FROM courses GROUP BY course_id
    UNION ALL
    SELECT 'enrolments', enrolment_id, count(*),
        count(DISTINCT (enrolment_id, student_id, course_id, enrolment_date, semester, status))
    FROM enrolments GROUP BY enrolment_id
    UNION ALL
    SELECT 'payments', payment_id, count(*),
        count(DISTINCT (payment_id, student_id, course_id, payment_date, amount, payment_method))
    FROM payments GROUP BY payment_id
)
SELECT table_name, source_key, n_rows, n_versions, n_versions > 1 AS conflict FROM v WHERE n_rows >= 2
