SELECT course_id, count(*) AS refunds, CAST(sum(amount) AS DECIMAL(22, 2)) AS refunded_amount,
    count(DISTINCT student_id) AS payers
FROM payments_ok WHERE amount < 0 GROUP BY course_id
