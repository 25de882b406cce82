, e AS (
    SELECT DISTINCT enrolment_id, student_id, course_id, coalesce(c_enrolment_date,
        CASE WHEN regexp_full_match(enrolment_date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(enrolment_date, '%d/%m/%Y') AS DATE) END) AS day,
        c_semester, c_status, ingested_at
    FROM en WHERE enrolment_id NOT IN (SELECT enrolment_id FROM enrolments_ok) AND student_id IS NOT NULL AND course_id IS NOT NULL
      AND length(c_semester) <= 20 AND length(c_status) <= 20 AND day IS NOT NULL
), p AS (
    SELECT DISTINCT payment_id, student_id, course_id, coalesce(c_payment_date,
        CASE WHEN regexp_full_match(payment_date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(payment_date, '%d/%m/%Y') AS DATE) END) AS day,
        coalesce(c_amount, CASE WHEN regexp_full_match(trim(amount), '-?\d{1,3}(,\d{3})+(\.\d+)?')
            THEN round(TRY_CAST(replace(trim(amount), ',', '') AS DECIMAL(38, 16)), 2) END) AS value, c_payment_method, ingested_at
    FROM pa WHERE payment_id NOT IN (SELECT payment_id FROM payments_ok) AND student_id IS NOT NULL AND course_id IS NOT NULL
      AND coalesce(length(c_payment_method) <= 50, true) AND day IS NOT NULL AND abs(value) < 10000000000
), latest (table_name, record_id, student_id, course_id, day, value) AS (
    SELECT 'enrolments', enrolment_id, student_id, course_id, day, NULL FROM e
    QUALIFY rank() OVER (PARTITION BY enrolment_id ORDER BY ingested_at DESC) = 1 AND count(*) OVER (PARTITION BY enrolment_id, ingested_at) = 1
    UNION ALL SELECT 'payments', payment_id, student_id, course_id, day, value FROM p
    QUALIFY rank() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1 AND count(*) OVER (PARTITION BY payment_id, ingested_at) = 1
)
SELECT * FROM latest
WHERE student_id IN (SELECT student_id FROM students_ok) AND course_id IN (SELECT course_id FROM courses_ok)
