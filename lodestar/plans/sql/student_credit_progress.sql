, completed AS (
    SELECT student_id, course_id, min(semester) AS semester FROM enrolments_ok WHERE status = 'COMPLETED' GROUP BY ALL
), attempted AS (
    SELECT student_id, semester, sum(credit_points) AS points
    FROM (SELECT DISTINCT student_id, course_id, semester FROM enrolments_ok) JOIN courses_ok USING (course_id) GROUP BY ALL
), earned AS (
    SELECT student_id, semester, sum(credit_points) AS points FROM completed JOIN courses_ok USING (course_id) GROUP BY ALL
)
SELECT a.student_id, a.semester, CAST(coalesce(a.points, 0) AS BIGINT), CAST(coalesce(e.points, 0) AS BIGINT),
    CAST(coalesce((SELECT sum(points) FROM earned x WHERE x.student_id = a.student_id AND x.semester <= a.semester), 0) AS BIGINT)
FROM attempted a LEFT JOIN earned e USING (student_id, semester)
