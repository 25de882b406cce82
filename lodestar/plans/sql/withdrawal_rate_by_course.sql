SELECT e.course_id, c.course_code, count(*) AS enrolments, count(*) FILTER (WHERE e.status = 'WITHDRAWN') AS withdrawn,
    CAST(count(*) FILTER (WHERE e.status = 'WITHDRAWN') AS DOUBLE) / count(*) AS withdrawal_rate
FROM enrolments_ok e JOIN courses_ok c USING (course_id)
GROUP BY e.course_id, c.course_code
