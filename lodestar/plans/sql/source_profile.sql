WITH profile AS (
    SELECT 'students' AS table_name, 'student_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE student_id IS NULL) AS n_null, count(*) FILTER (WHERE student_id IS NULL) AS n_missing, count(DISTINCT student_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM students
    UNION ALL SELECT 'students' AS table_name, 'first_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE first_name IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(first_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT first_name) AS n_distinct, CAST(max(length(first_name)) AS INTEGER) AS max_length FROM students
    UNION ALL SELECT 'students' AS table_name, 'last_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_name IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(last_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT last_name) AS n_distinct, CAST(max(length(last_name)) AS INTEGER) AS max_length FROM students
    UNION ALL SELECT 'students' AS table_name, 'date_of_birth' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_of_birth IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(date_of_birth)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT date_of_birth) AS n_distinct, CAST(max(length(date_of_birth)) AS INTEGER) AS max_length FROM students
    UNION ALL SELECT 'students' AS table_name, 'gender' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE gender IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(gender)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT gender) AS n_distinct, CAST(max(length(gender)) AS INTEGER) AS max_length FROM students
    UNION ALL SELECT 'students' AS table_name, 'country' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE country IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(country)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT country) AS n_distinct, CAST(max(length(country)) AS INTEGER) AS max_length FROM students
    UNION ALL SELECT 'students_next' AS table_name, 'student_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE student_id IS NULL) AS n_null, count(*) FILTER (WHERE student_id IS NULL) AS n_missing, count(DISTINCT student_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM students_next
    UNION ALL SELECT 'students_next' AS table_name, 'first_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE first_name IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(first_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT first_name) AS n_distinct, CAST(max(length(first_name)) AS INTEGER) AS max_length FROM students_next
    UNION ALL SELECT 'students_next' AS table_name, 'last_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_name IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(last_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT last_name) AS n_distinct, CAST(max(length(last_name)) AS INTEGER) AS max_length FROM students_next
    UNION ALL SELECT 'students_next' AS table_name, 'date_of_birth' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE date_of_birth IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(date_of_birth)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT date_of_birth) AS n_distinct, CAST(max(length(date_of_birth)) AS INTEGER) AS max_length FROM students_next
    UNION ALL SELECT 'students_next' AS table_name, 'gender' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE gender IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(gender)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT gender) AS n_distinct, CAST(max(length(gender)) AS INTEGER) AS max_length FROM students_next
    UNION ALL SELECT 'students_next' AS table_name, 'country' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE country IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(country)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT country) AS n_distinct, CAST(max(length(country)) AS INTEGER) AS max_length FROM students_next
    UNION ALL SELECT 'courses' AS table_name, 'course_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE course_id IS NULL) AS n_null, count(*) FILTER (WHERE course_id IS NULL) AS n_missing, count(DISTINCT course_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM courses
    UNION ALL SELECT 'courses' AS table_name, 'course_code' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE course_code IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(course_code)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT course_code) AS n_distinct, CAST(max(length(course_code)) AS INTEGER) AS max_length FROM courses
    UNION ALL SELECT 'courses' AS table_name, 'course_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE course_name IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(course_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT course_name) AS n_distinct, CAST(max(length(course_name)) AS INTEGER) AS max_length FROM courses
    UNION ALL SELECT 'courses' AS table_name, 'department' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE department IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(department)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT department) AS n_distinct, CAST(max(length(department)) AS INTEGER) AS max_length FROM courses
    UNION ALL SELECT 'courses' AS table_name, 'credit_points' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE credit_points IS NULL) AS n_null, count(*) FILTER (WHERE credit_points IS NULL) AS n_missing, count(DISTINCT credit_points) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM courses
    UNION ALL SELECT 'courses' AS table_name, 'level' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE level IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(level)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT level) AS n_distinct, CAST(max(length(level)) AS INTEGER) AS max_length FROM courses
    UNION ALL SELECT 'enrolments' AS table_name, 'enrolment_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE enrolment_id IS NULL) AS n_null, count(*) FILTER (WHERE enrolment_id IS NULL) AS n_missing, count(DISTINCT enrolment_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM enrolments
    UNION ALL SELECT 'enrolments' AS table_name, 'student_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE student_id IS NULL) AS n_null, count(*) FILTER (WHERE student_id IS NULL) AS n_missing, count(DISTINCT student_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM enrolments
    UNION ALL SELECT 'enrolments' AS table_name, 'course_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE course_id IS NULL) AS n_null, count(*) FILTER (WHERE course_id IS NULL) AS n_missing, count(DISTINCT course_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM enrolments
    UNION ALL SELECT 'enrolments' AS table_name, 'enrolment_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE enrolment_date IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(enrolment_date)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT enrolment_date) AS n_distinct, CAST(max(length(enrolment_date)) AS INTEGER) AS max_length FROM enrolments
    UNION ALL SELECT 'enrolments' AS table_name, 'semester' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE semester IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(semester)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT semester) AS n_distinct, CAST(max(length(semester)) AS INTEGER) AS max_length FROM enrolments
    UNION ALL SELECT 'enrolments' AS table_name, 'status' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE status IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(status)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT status) AS n_distinct, CAST(max(length(status)) AS INTEGER) AS max_length FROM enrolments
    UNION ALL SELECT 'enrolments' AS table_name, 'ingested_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ingested_at IS NULL) AS n_null, count(*) FILTER (WHERE ingested_at IS NULL) AS n_missing, count(DISTINCT ingested_at) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM enrolments
    UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE payment_id IS NULL) AS n_null, count(*) FILTER (WHERE payment_id IS NULL) AS n_missing, count(DISTINCT payment_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM payments
    UNION ALL SELECT 'payments' AS table_name, 'student_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE student_id IS NULL) AS n_null, count(*) FILTER (WHERE student_id IS NULL) AS n_missing, count(DISTINCT student_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM payments
    UNION ALL SELECT 'payments' AS table_name, 'course_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE course_id IS NULL) AS n_null, count(*) FILTER (WHERE course_id IS NULL) AS n_missing, count(DISTINCT course_id) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM payments
    UNION ALL SELECT 'payments' AS table_name, 'payment_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE payment_date IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(payment_date)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT payment_date) AS n_distinct, CAST(max(length(payment_date)) AS INTEGER) AS max_length FROM payments
    UNION ALL SELECT 'payments' AS table_name, 'amount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE amount IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(amount)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT amount) AS n_distinct, CAST(max(length(amount)) AS INTEGER) AS max_length FROM payments
    UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE payment_method IS NULL) AS n_null, count(*) FILTER (WHERE coalesce(upper(trim(payment_method)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true)) AS n_missing, count(DISTINCT payment_method) AS n_distinct, CAST(max(length(payment_method)) AS INTEGER) AS max_length FROM payments
    UNION ALL SELECT 'payments' AS table_name, 'ingested_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ingested_at IS NULL) AS n_null, count(*) FILTER (WHERE ingested_at IS NULL) AS n_missing, count(DISTINCT ingested_at) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM payments
)
SELECT * FROM profile
