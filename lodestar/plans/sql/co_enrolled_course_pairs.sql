, b AS (SELECT DISTINCT student_id, semester, course_id FROM enrolments_ok)
SELECT x.course_id AS course_a, y.course_id AS course_b, count(DISTINCT x.student_id) AS students
FROM b x JOIN b y ON x.student_id = y.student_id AND x.semester = y.semester AND x.course_id < y.course_id
GROUP BY x.course_id, y.course_id
ORDER BY students DESC, course_a, course_b
LIMIT 1000
