SELECT 'students' AS table_name, 'student_id' AS column_name, count(*) FILTER (WHERE student_id IS NULL) AS n_missing FROM st
UNION ALL SELECT 'students', 'first_name', count(*) FILTER (WHERE c_first_name IS NULL) FROM st
UNION ALL SELECT 'students', 'last_name', count(*) FILTER (WHERE c_last_name IS NULL) FROM st
UNION ALL SELECT 'courses', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM co
UNION ALL SELECT 'courses', 'course_code', count(*) FILTER (WHERE c_course_code IS NULL) FROM co
UNION ALL SELECT 'courses', 'course_name', count(*) FILTER (WHERE c_course_name IS NULL) FROM co
UNION ALL SELECT 'enrolments', 'enrolment_id', count(*) FILTER (WHERE enrolment_id IS NULL) FROM en
UNION ALL SELECT 'enrolments', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM en
UNION ALL SELECT 'enrolments', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM en
UNION ALL SELECT 'enrolments', 'enrolment_date', count(*) FILTER (WHERE c_enrolment_date IS NULL) FROM en
UNION ALL SELECT 'enrolments', 'semester', count(*) FILTER (WHERE c_semester IS NULL) FROM en
UNION ALL SELECT 'enrolments', 'status', count(*) FILTER (WHERE c_status IS NULL) FROM en
UNION ALL SELECT 'payments', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM pa
UNION ALL SELECT 'payments', 'student_id', count(*) FILTER (WHERE student_id IS NULL) FROM pa
UNION ALL SELECT 'payments', 'course_id', count(*) FILTER (WHERE course_id IS NULL) FROM pa
UNION ALL SELECT 'payments', 'payment_date', count(*) FILTER (WHERE c_payment_date IS NULL) FROM pa
UNION ALL SELECT 'payments', 'amount', count(*) FILTER (WHERE amount_missing) FROM pa
