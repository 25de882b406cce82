WITH x AS (
    SELECT 'enrolments' AS table_name, enrolment_id AS source_key,
        CASE WHEN regexp_full_match(enrolment_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN CAST(try_strptime(substr(enrolment_date, 1, 10), '%Y-%m-%d') AS DATE) END AS business_date,
        ingested_at
    FROM enrolments
    UNION ALL
    SELECT 'payments', payment_id,
        CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN CAST(try_strptime(substr(payment_date, 1, 10), '%Y-%m-%d') AS DATE) END,
        ingested_at
    FROM payments
)
SELECT table_name, source_key, business_date, ingested_at,
    CAST(CAST(timezone('UTC', ingested_at) AS DATE) - business_date AS INTEGER) AS delay_days
FROM x
WHERE business_date IS NOT NULL AND CAST(timezone('UTC', ingested_at) AS DATE) - business_date > 14
