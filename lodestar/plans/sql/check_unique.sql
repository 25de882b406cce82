WITH v AS (
    SELECT 'students' AS table_name, 'student_id' AS column_name, CAST(student_id AS VARCHAR) AS key_value,
        count(*) AS n_rows, count(DISTINCT (student_id, first_name, last_name, date_of_birth, gender, country)) AS n_versions
    FROM students WHERE student_id IS NOT NULL GROUP BY student_id
    UNION ALL
    SELECT 'courses', 'course_id', CAST(course_id AS VARCHAR), count(*),
        count(DISTINCT (course_id, course_code, course_name, department, credit_points, level))
    FROM courses WHERE course_id IS NOT NULL GROUP BY course_id
    UNION ALL
    SELECT 'courses', 'course_code', course_code, count(*),
        count(DISTINCT (course_id, course_code, course_name, department, credit_points, level))
    FROM courses WHERE course_code IS NOT NULL GROUP BY course_code
    UNION ALL
    SELECT 'enrolments', 'enrolment_id', CAST(enrolment_id AS VARCHAR), count(*),
        count(DISTINCT (enrolment_id, student_id, course_id, enrolment_date, semester, status))
    FROM enrolments WHERE enrolment_id IS NOT NULL GROUP BY enrolment_id
    UNION ALL
    SELECT 'payments', 'payment_id', CAST(payment_id AS VARCHAR), count(*),
        count(DISTINCT (payment_id, student_id, course_id, payment_date, amount, payment_method))
    FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id
)
SELECT * FROM v WHERE n_versions >= 2
