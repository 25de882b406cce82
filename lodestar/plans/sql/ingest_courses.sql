SELECT course_id, course_code, course_name, department, credit_points, level FROM courses_ok
