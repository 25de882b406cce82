-- Accepted operational rows, dimensions and fact of one load on an empty
-- warehouse, written as plain SQL over the raw tables students, courses,
-- enrolments and payments. Each report file continues this WITH clause.
WITH
st AS (
    SELECT *,
        CASE WHEN NOT coalesce(upper(trim(first_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN first_name END AS c_first_name,
        CASE WHEN NOT coalesce(upper(trim(last_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN last_name END AS c_last_name,
        CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN CAST(try_strptime(substr(date_of_birth, 1, 10), '%Y-%m-%d') AS DATE) END AS c_date_of_birth,
        CASE WHEN NOT coalesce(upper(trim(gender)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN gender END AS c_gender,
        CASE WHEN NOT coalesce(upper(trim(country)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN country END AS c_country
    FROM students
),
st_versions AS (
    SELECT student_id, count(*) AS nv
    FROM (SELECT DISTINCT student_id, first_name, last_name, date_of_birth, gender, country FROM students)
    GROUP BY student_id
),
students_ok AS (
    SELECT DISTINCT st.student_id, c_first_name AS first_name, c_last_name AS last_name,
        c_date_of_birth AS date_of_birth, c_gender AS gender, c_country AS country
    FROM st JOIN st_versions USING (student_id)
    WHERE nv = 1 AND st.student_id IS NOT NULL
      AND c_first_name IS NOT NULL AND c_last_name IS NOT NULL
      AND length(c_first_name) <= 100 AND length(c_last_name) <= 100
      AND coalesce(length(c_gender) <= 20, true) AND coalesce(length(c_country) <= 100, true)
),
co AS (
    SELECT *,
        CASE WHEN NOT coalesce(upper(trim(course_code)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN course_code END AS c_course_code,
        CASE WHEN NOT coalesce(upper(trim(course_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN course_name END AS c_course_name,
        CASE WHEN NOT coalesce(upper(trim(department)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN department END AS c_department,
        CASE WHEN NOT coalesce(upper(trim(level)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN level END AS c_level
    FROM courses
),
co_versions AS (
    SELECT course_id, count(*) AS nv
    FROM (SELECT DISTINCT course_id, course_code, course_name, department, credit_points, level FROM courses)
    GROUP BY course_id
),
co_shared AS (
    SELECT course_code FROM courses WHERE course_code IS NOT NULL
    GROUP BY course_code HAVING count(DISTINCT course_id) > 1
),
courses_ok AS (
    SELECT DISTINCT co.course_id, c_course_code AS course_code, c_course_name AS course_name,
        c_department AS department, credit_points, c_level AS level
    FROM co JOIN co_versions USING (course_id)
    WHERE nv = 1 AND co.course_id IS NOT NULL
      AND c_course_code IS NOT NULL AND c_course_name IS NOT NULL
      AND length(c_course_code) <= 20 AND length(c_course_name) <= 255
      AND coalesce(length(c_department) <= 100, true) AND coalesce(length(c_level) <= 50, true)
      AND co.course_code NOT IN (SELECT course_code FROM co_shared)
),
en AS (
    SELECT *,
        CASE WHEN regexp_full_match(enrolment_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN CAST(try_strptime(substr(enrolment_date, 1, 10), '%Y-%m-%d') AS DATE) END AS c_enrolment_date,
        CASE WHEN NOT coalesce(upper(trim(semester)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN semester END AS c_semester,
        CASE WHEN NOT coalesce(upper(trim(status)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN status END AS c_status
    FROM enrolments
),
en_versions AS (
    SELECT enrolment_id, count(*) AS nv
    FROM (SELECT DISTINCT enrolment_id, student_id, course_id, enrolment_date, semester, status FROM enrolments)
    GROUP BY enrolment_id
),
enrolments_ok AS (
    SELECT DISTINCT en.enrolment_id, student_id, course_id, c_enrolment_date AS enrolment_date,
        c_semester AS semester, c_status AS status
    FROM en JOIN en_versions USING (enrolment_id)
    WHERE nv = 1 AND student_id IS NOT NULL AND course_id IS NOT NULL
      AND c_enrolment_date IS NOT NULL AND c_semester IS NOT NULL AND c_status IS NOT NULL
      AND length(c_semester) <= 20 AND length(c_status) <= 20
      AND student_id IN (SELECT student_id FROM students_ok)
      AND course_id IN (SELECT course_id FROM courses_ok)
),
pa AS (
    SELECT *,
        CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN CAST(try_strptime(substr(payment_date, 1, 10), '%Y-%m-%d') AS DATE) END AS c_payment_date,
        CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d+)?')
             THEN round(TRY_CAST(trim(amount) AS DECIMAL(38, 16)), 2) END AS c_amount,
        coalesce(upper(trim(amount)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) AS amount_missing,
        CASE WHEN NOT coalesce(upper(trim(payment_method)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN payment_method END AS c_payment_method
    FROM payments
),
pa_versions AS (
    SELECT payment_id, count(*) AS nv
    FROM (SELECT DISTINCT payment_id, student_id, course_id, payment_date, amount, payment_method FROM payments)
    GROUP BY payment_id
),
payments_ok AS (
    SELECT DISTINCT pa.payment_id, student_id, course_id, c_payment_date AS payment_date,
        CAST(CASE WHEN abs(c_amount) < 10000000000 THEN c_amount END AS DECIMAL(12, 2)) AS amount, c_payment_method AS payment_method
    FROM pa JOIN pa_versions USING (payment_id)
    WHERE nv = 1 AND student_id IS NOT NULL AND course_id IS NOT NULL
      AND c_payment_date IS NOT NULL AND NOT amount_missing
      AND c_amount IS NOT NULL AND abs(c_amount) < 10000000000
      AND coalesce(length(c_payment_method) <= 50, true)
      AND student_id IN (SELECT student_id FROM students_ok)
      AND course_id IN (SELECT course_id FROM courses_ok)
),
dim_student AS (
    SELECT CAST(row_number() OVER (ORDER BY student_id) AS BIGINT) AS student_key, student_id,
        first_name || ' ' || last_name AS full_name, gender, country
    FROM students_ok
),
dim_course AS (
    SELECT CAST(row_number() OVER (ORDER BY course_id) AS BIGINT) AS course_key, course_id, course_code,
        course_name, department, credit_points, level
    FROM courses_ok
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date_actual,
        CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
        strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter
    FROM (SELECT enrolment_date AS d FROM enrolments_ok UNION SELECT payment_date AS d FROM payments_ok)
),
counting AS (
    -- Every payment books itself to the enrolments it came after or with.
    SELECT enrolment_id, payment_id, amount
    FROM payments_ok JOIN enrolments_ok USING (student_id, course_id)
    WHERE enrolment_date <= payment_date
),
booked AS (
    SELECT enrolment_id, payment_id, amount FROM counting
    UNION ALL
    SELECT enrolment_id, NULL, 0 FROM enrolments_ok
    WHERE enrolment_id NOT IN (SELECT enrolment_id FROM counting)
),
fact_rows AS (
    SELECT student_key, course_key,
        CAST(strftime(enrolment_date, '%Y%m%d') AS INTEGER) AS date_key, enrolment_id, payment_id,
        CAST(amount AS DECIMAL(12, 2)) AS payment_amount, status AS enrolment_status, semester
    FROM booked JOIN enrolments_ok USING (enrolment_id)
    JOIN (SELECT student_id, student_key FROM dim_student) USING (student_id)
    JOIN (SELECT course_id, course_key FROM dim_course) USING (course_id)
),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY enrolment_id, payment_id NULLS FIRST) AS BIGINT) AS fact_enrolment_id,
        student_key, course_key, date_key, enrolment_id, payment_amount, enrolment_status, semester
    FROM fact_rows
)
