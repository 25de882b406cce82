, bad AS (
    SELECT 'students' AS table_name, 'first_name' AS column_name, first_name AS bad_value FROM st WHERE length(c_first_name) > 100
    UNION ALL SELECT 'students', 'last_name', last_name FROM st WHERE length(c_last_name) > 100
    UNION ALL SELECT 'students', 'gender', gender FROM st WHERE length(c_gender) > 20
    UNION ALL SELECT 'students', 'country', country FROM st WHERE length(c_country) > 100
    UNION ALL SELECT 'courses', 'course_code', course_code FROM co WHERE length(c_course_code) > 20
    UNION ALL SELECT 'courses', 'course_name', course_name FROM co WHERE length(c_course_name) > 255
    UNION ALL SELECT 'courses', 'department', department FROM co WHERE length(c_department) > 100
    UNION ALL SELECT 'courses', 'level', level FROM co WHERE length(c_level) > 50
    UNION ALL SELECT 'enrolments', 'semester', semester FROM en WHERE length(c_semester) > 20
    UNION ALL SELECT 'enrolments', 'status', status FROM en WHERE length(c_status) > 20
    UNION ALL SELECT 'payments', 'amount', amount FROM pa
        WHERE NOT amount_missing AND (c_amount IS NULL OR abs(c_amount) >= 10000000000)
    UNION ALL SELECT 'payments', 'payment_method', payment_method FROM pa WHERE length(c_payment_method) > 50
)
SELECT table_name, column_name, bad_value, count(*) AS n_rows FROM bad GROUP BY ALL
