, e_sound AS (
    SELECT *,
        CASE WHEN regexp_full_match(enrolment_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN CAST(try_strptime(substr(enrolment_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
        coalesce(upper(trim(semester)) NOT IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE') AND length(semester) <= 20, false)
        AND coalesce(upper(trim(status)) NOT IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE') AND length(status) <= 20, false)
        AND coalesce(student_id IN (SELECT student_id FROM students_ok), false)
        AND coalesce(course_id IN (SELECT course_id FROM courses_ok), false) AS sound
    FROM enrolment_changes
), e_last AS (
    SELECT * FROM e_sound
    WHERE enrolment_id IS NOT NULL AND (op = 'delete' OR op IN ('insert', 'update') AND sound AND d IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY enrolment_id ORDER BY change_id DESC, ingested_at DESC) = 1
), e_now AS (
    SELECT enrolment_id, student_id, course_id, enrolment_date, semester, status FROM enrolments_ok
    WHERE enrolment_id NOT IN (SELECT enrolment_id FROM e_last)
    UNION ALL
    SELECT enrolment_id, student_id, course_id, d, semester, status FROM e_last WHERE op <> 'delete'
), p_sound AS (
    SELECT *,
        CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN CAST(try_strptime(substr(payment_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
        CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d+)?')
             THEN round(TRY_CAST(trim(amount) AS DECIMAL(38, 16)), 2) END AS value,
        coalesce(upper(trim(payment_method)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE') OR length(payment_method) <= 50, true)
        AND coalesce(student_id IN (SELECT student_id FROM students_ok), false)
        AND coalesce(course_id IN (SELECT course_id FROM courses_ok), false) AS sound
    FROM payment_changes
), p_last AS (
    SELECT * FROM p_sound
    WHERE payment_id IS NOT NULL AND (op = 'delete'
        OR op IN ('insert', 'update') AND sound AND d IS NOT NULL AND coalesce(abs(value) < 10000000000, false))
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_id DESC, ingested_at DESC) = 1
), p_now AS (
    SELECT payment_id, student_id, course_id, payment_date, amount FROM payments_ok
    WHERE payment_id NOT IN (SELECT payment_id FROM p_last)
    UNION ALL
    SELECT payment_id, student_id, course_id, d, value FROM p_last WHERE op <> 'delete'
)
SELECT e.enrolment_id, p.payment_id, student_key, course_key, CAST(strftime(e.enrolment_date, '%Y%m%d') AS INTEGER),
    coalesce(p.amount, 0), e.status, e.semester
FROM e_now e JOIN dim_student s ON s.student_id = e.student_id JOIN dim_course c ON c.course_id = e.course_id
LEFT JOIN p_now p ON p.student_id = e.student_id AND p.course_id = e.course_id AND p.payment_date >= e.enrolment_date
