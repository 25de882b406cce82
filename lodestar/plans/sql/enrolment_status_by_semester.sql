SELECT semester,
    count(*) FILTER (WHERE status = 'ENROLLED') AS enrolled,
    count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
    count(*) FILTER (WHERE status = 'WITHDRAWN') AS withdrawn,
    count(*) FILTER (WHERE status = 'DEFERRED') AS deferred,
    count(*) FILTER (WHERE status NOT IN ('ENROLLED', 'COMPLETED', 'WITHDRAWN', 'DEFERRED')) AS other,
    count(*) AS total
FROM enrolments_ok GROUP BY semester
