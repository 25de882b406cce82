, fees AS (
    SELECT course_id, CASE WHEN regexp_full_match(trim(fee), '-?\d+(\.\d+)?')
        THEN round(TRY_CAST(trim(fee) AS DECIMAL(38, 16)), 2) END AS value
    FROM course_fees
), paid AS (
    SELECT enrolment_id, student_id, course_id, semester, coalesce(sum(amount), 0) AS amount_paid
    FROM enrolments_ok LEFT JOIN counting USING (enrolment_id) GROUP BY ALL
)
SELECT enrolment_id, student_id, course_id, semester, value, amount_paid, amount_paid - value,
    CASE WHEN value IS NULL THEN 'no_fee' WHEN amount_paid < value THEN 'underpaid'
         WHEN amount_paid > value THEN 'overpaid' ELSE 'settled' END
FROM paid LEFT JOIN (SELECT course_id, value FROM fees WHERE abs(value) < 10000000000) USING (course_id)
