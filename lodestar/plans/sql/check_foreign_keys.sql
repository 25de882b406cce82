SELECT 'enrolments' AS child_table, 'student_id' AS column_name, student_id AS missing_id, count(*) AS n_rows
FROM enrolments WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students_ok) GROUP BY student_id
UNION ALL
SELECT 'enrolments', 'course_id', course_id, count(*)
FROM enrolments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses_ok) GROUP BY course_id
UNION ALL
SELECT 'payments', 'student_id', student_id, count(*)
FROM payments WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students_ok) GROUP BY student_id
UNION ALL
SELECT 'payments', 'course_id', course_id, count(*)
FROM payments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses_ok) GROUP BY course_id
