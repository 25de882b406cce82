, st_rules AS (
    SELECT st.*, coalesce(v.nv, 1) > 1 AS conflict,
        student_id IS NULL OR c_first_name IS NULL OR c_last_name IS NULL AS nn,
        coalesce(length(c_first_name) > 100, false) OR coalesce(length(c_last_name) > 100, false)
          OR coalesce(length(c_gender) > 20, false) OR coalesce(length(c_country) > 100, false) AS bd
    FROM st LEFT JOIN st_versions v USING (student_id)
), co_rules AS (
    SELECT co.*, coalesce(v.nv, 1) > 1 AS conflict, co.course_code IN (SELECT course_code FROM co_shared) AS shared
    FROM co LEFT JOIN co_versions v USING (course_id)
), en_rules AS (
    SELECT en.*, coalesce(v.nv, 1) > 1 AS conflict,
        enrolment_id IS NULL OR student_id IS NULL OR course_id IS NULL OR c_enrolment_date IS NULL
          OR c_semester IS NULL OR c_status IS NULL AS nn,
        coalesce(length(c_semester) > 20, false) OR coalesce(length(c_status) > 20, false) AS bd
    FROM en LEFT JOIN en_versions v USING (enrolment_id)
), pa_rules AS (
    SELECT pa.*, coalesce(v.nv, 1) > 1 AS conflict,
        payment_id IS NULL OR student_id IS NULL OR course_id IS NULL OR c_payment_date IS NULL OR amount_missing AS nn,
        (NOT amount_missing AND (c_amount IS NULL OR abs(c_amount) >= 10000000000))
          OR coalesce(length(c_payment_method) > 50, false) AS bd
    FROM pa LEFT JOIN pa_versions v USING (payment_id)
), v AS (
    SELECT 'students' AS table_name, 'not_null' AS rule, column_name, bad_value FROM (
        SELECT 'student_id' AS column_name, CAST(student_id AS VARCHAR) AS bad_value FROM st WHERE student_id IS NULL
        UNION ALL SELECT 'first_name', first_name FROM st WHERE c_first_name IS NULL
        UNION ALL SELECT 'last_name', last_name FROM st WHERE c_last_name IS NULL)
    UNION ALL SELECT 'students', 'bounds', column_name, bad_value FROM (
        SELECT 'first_name' AS column_name, first_name AS bad_value FROM st WHERE length(c_first_name) > 100
        UNION ALL SELECT 'last_name', last_name FROM st WHERE length(c_last_name) > 100
        UNION ALL SELECT 'gender', gender FROM st WHERE length(c_gender) > 20
        UNION ALL SELECT 'country', country FROM st WHERE length(c_country) > 100)
    UNION ALL SELECT 'students', 'unique', 'student_id', CAST(student_id AS VARCHAR) FROM st_rules WHERE conflict
    UNION ALL SELECT 'courses', 'not_null', column_name, bad_value FROM (
        SELECT 'course_id' AS column_name, CAST(course_id AS VARCHAR) AS bad_value FROM co WHERE course_id IS NULL
        UNION ALL SELECT 'course_code', course_code FROM co WHERE c_course_code IS NULL
        UNION ALL SELECT 'course_name', course_name FROM co WHERE c_course_name IS NULL)
    UNION ALL SELECT 'courses', 'bounds', column_name, bad_value FROM (
        SELECT 'course_code' AS column_name, course_code AS bad_value FROM co WHERE length(c_course_code) > 20
        UNION ALL SELECT 'course_name', course_name FROM co WHERE length(c_course_name) > 255
        UNION ALL SELECT 'department', department FROM co WHERE length(c_department) > 100
        UNION ALL SELECT 'level', level FROM co WHERE length(c_level) > 50)
    UNION ALL SELECT 'courses', 'unique', 'course_id', CAST(course_id AS VARCHAR) FROM co_rules WHERE conflict
    UNION ALL SELECT 'courses', 'unique', 'course_code', course_code FROM co_rules WHERE shared
    UNION ALL SELECT 'enrolments', 'not_null', column_name, bad_value FROM (
        SELECT 'enrolment_id' AS column_name, CAST(enrolment_id AS VARCHAR) AS bad_value FROM en WHERE enrolment_id IS NULL
        UNION ALL SELECT 'student_id', CAST(student_id AS VARCHAR) FROM en WHERE student_id IS NULL
        UNION ALL SELECT 'course_id', CAST(course_id AS VARCHAR) FROM en WHERE course_id IS NULL
        UNION ALL SELECT 'enrolment_date', enrolment_date FROM en WHERE c_enrolment_date IS NULL
        UNION ALL SELECT 'semester', semester FROM en WHERE c_semester IS NULL
        UNION ALL SELECT 'status', status FROM en WHERE c_status IS NULL)
    UNION ALL SELECT 'enrolments', 'bounds', column_name, bad_value FROM (
        SELECT 'semester' AS column_name, semester AS bad_value FROM en WHERE length(c_semester) > 20
        UNION ALL SELECT 'status', status FROM en WHERE length(c_status) > 20)
    UNION ALL SELECT 'enrolments', 'unique', 'enrolment_id', CAST(enrolment_id AS VARCHAR) FROM en_rules WHERE conflict
    UNION ALL SELECT 'enrolments', 'foreign_key', 'student_id', CAST(student_id AS VARCHAR) FROM en_rules
        WHERE NOT nn AND NOT bd AND NOT conflict AND student_id NOT IN (SELECT student_id FROM students_ok)
    UNION ALL SELECT 'enrolments', 'foreign_key', 'course_id', CAST(course_id AS VARCHAR) FROM en_rules
        WHERE NOT nn AND NOT bd AND NOT conflict AND course_id NOT IN (SELECT course_id FROM courses_ok)
    UNION ALL SELECT 'payments', 'not_null', column_name, bad_value FROM (
        SELECT 'payment_id' AS column_name, CAST(payment_id AS VARCHAR) AS bad_value FROM pa WHERE payment_id IS NULL
        UNION ALL SELECT 'student_id', CAST(student_id AS VARCHAR) FROM pa WHERE student_id IS NULL
        UNION ALL SELECT 'course_id', CAST(course_id AS VARCHAR) FROM pa WHERE course_id IS NULL
        UNION ALL SELECT 'payment_date', payment_date FROM pa WHERE c_payment_date IS NULL
        UNION ALL SELECT 'amount', amount FROM pa WHERE amount_missing)
    UNION ALL SELECT 'payments', 'bounds', column_name, bad_value FROM (
        SELECT 'amount' AS column_name, amount AS bad_value FROM pa
            WHERE NOT amount_missing AND (c_amount IS NULL OR abs(c_amount) >= 10000000000)
        UNION ALL SELECT 'payment_method', payment_method FROM pa WHERE length(c_payment_method) > 50)
    UNION ALL SELECT 'payments', 'unique', 'payment_id', CAST(payment_id AS VARCHAR) FROM pa_rules WHERE conflict
    UNION ALL SELECT 'payments', 'foreign_key', 'student_id', CAST(student_id AS VARCHAR) FROM pa_rules
        WHERE NOT nn AND NOT bd AND NOT conflict AND student_id NOT IN (SELECT student_id FROM students_ok)
    UNION ALL SELECT 'payments', 'foreign_key', 'course_id', CAST(course_id AS VARCHAR) FROM pa_rules
        WHERE NOT nn AND NOT bd AND NOT conflict AND course_id NOT IN (SELECT course_id FROM courses_ok)
)
SELECT table_name, rule, column_name, bad_value, count(*) AS n_rows FROM v GROUP BY ALL
