SELECT d AS activity_date, bool_or(e) AS in_enrolments, bool_or(p) AS in_payments
FROM (SELECT enrolment_date AS d, true AS e, false AS p FROM enrolments_ok
      UNION ALL SELECT payment_date, false, true FROM payments_ok)
GROUP BY d
