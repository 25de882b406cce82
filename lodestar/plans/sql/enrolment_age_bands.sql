, a AS (
    SELECT e.student_id, e.status,
        year(e.enrolment_date) - year(s.date_of_birth)
          - CASE WHEN month(e.enrolment_date) < month(s.date_of_birth)
                   OR (month(e.enrolment_date) = month(s.date_of_birth) AND day(e.enrolment_date) < day(s.date_of_birth))
                 THEN 1 ELSE 0 END AS age
    FROM enrolments_ok e JOIN students_ok s USING (student_id)
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 40 THEN '40_plus' WHEN age >= 30 THEN '30_39'
            WHEN age >= 25 THEN '25_29' WHEN age >= 21 THEN '21_24' WHEN age >= 18 THEN '18_20' ELSE 'under_18' END AS age_band,
    count(*) AS enrolments, count(*) FILTER (WHERE status = 'WITHDRAWN') AS withdrawn, count(DISTINCT student_id) AS students
FROM a GROUP BY 1
