SELECT course_id, course_code, course_name, department FROM courses_ok
WHERE course_id NOT IN (SELECT course_id FROM enrolments_ok)
