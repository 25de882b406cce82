, firsts AS (
    SELECT student_id, arg_min(semester, (enrolment_date, semester)) AS cohort_semester
    FROM enrolments_ok GROUP BY student_id
), sizes AS (
    SELECT cohort_semester, count(*) AS cohort_size FROM firsts GROUP BY cohort_semester
)
SELECT f.cohort_semester, e.semester, count(DISTINCT e.student_id) AS active_students, s.cohort_size
FROM enrolments_ok e JOIN firsts f USING (student_id) JOIN sizes s USING (cohort_semester)
WHERE e.semester >= f.cohort_semester
GROUP BY f.cohort_semester, e.semester, s.cohort_size
