SELECT e.course_id, c.course_code, count(DISTINCT e.student_id) AS students, count(*) AS enrolments
FROM enrolments_ok e JOIN courses_ok c USING (course_id)
GROUP BY e.course_id, c.course_code
