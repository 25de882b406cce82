SELECT student_id, first_name, last_name, country FROM students_ok
WHERE student_id NOT IN (SELECT student_id FROM enrolments_ok)
