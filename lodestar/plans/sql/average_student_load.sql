SELECT semester, CAST(avg(n) AS DOUBLE) AS avg_courses_per_student
FROM (SELECT semester, student_key, count(*) AS n FROM fact GROUP BY semester, student_key)
GROUP BY semester ORDER BY semester
