SELECT enrolment_id, student_id, course_id, enrolment_date, semester, status FROM enrolments_ok
