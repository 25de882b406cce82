SELECT semester, count(DISTINCT student_id) AS students, count(DISTINCT course_id) AS courses, count(*) AS enrolments
FROM enrolments_ok GROUP BY semester
