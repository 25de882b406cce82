, fees AS (
    SELECT course_id, round(TRY_CAST(trim(fee) AS DECIMAL(38, 16)), 2) AS value
    FROM course_fees WHERE regexp_full_match(trim(fee), '-?\d+(\.\d+)?')
), debits AS (
    SELECT student_id, course_id, enrolment_date AS day, value AS owed, 'e' || enrolment_id AS id
    FROM enrolments_ok JOIN fees USING (course_id) WHERE value > 0 AND value < 10000000000 AND status <> 'WITHDRAWN'
    UNION ALL SELECT student_id, course_id, payment_date, -amount, 'p' || payment_id FROM payments_ok WHERE amount < 0
), credits AS (
    SELECT student_id, course_id, payment_date AS day, amount FROM payments_ok WHERE amount > 0
), settled AS (
    -- Debits one after the other; each is open as far as the sum up to it exceeds all credits.
    SELECT d.*, greatest(0, least(owed, sum(owed) OVER (PARTITION BY student_id, course_id ORDER BY day, id) - coalesce(
        (SELECT sum(amount) FROM credits c WHERE c.student_id = d.student_id AND c.course_id = d.course_id), 0))) AS due
    FROM debits d
), aged AS (
    SELECT *, (SELECT max(day) FROM (SELECT day FROM debits UNION ALL SELECT day FROM credits)) - day AS age FROM settled WHERE due > 0
)
SELECT student_id, course_id, sum(due), coalesce(sum(due) FILTER (age <= 30), 0), coalesce(sum(due) FILTER (age BETWEEN 31 AND 60), 0),
    coalesce(sum(due) FILTER (age BETWEEN 61 AND 90), 0), coalesce(sum(due) FILTER (age > 90), 0), min(day)
FROM aged GROUP BY ALL
