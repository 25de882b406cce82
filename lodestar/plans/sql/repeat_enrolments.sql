SELECT student_id, course_id, count(*) AS n_enrolments, min(enrolment_date) AS first_enrolment_date,
    max(enrolment_date) AS last_enrolment_date, count(*) FILTER (WHERE status = 'WITHDRAWN') AS n_withdrawn
FROM enrolments_ok GROUP BY student_id, course_id HAVING count(*) >= 2
