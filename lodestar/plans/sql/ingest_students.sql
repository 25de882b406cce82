SELECT student_id, first_name, last_name, date_of_birth, gender, country FROM students_ok
