, late AS (
    SELECT student_id FROM next_ok WHERE student_id NOT IN (SELECT student_id FROM students_ok)
)
SELECT 'students', student_id, student_id FROM late
UNION ALL
SELECT DISTINCT 'enrolments', enrolment_id, student_id FROM en JOIN en_versions USING (enrolment_id)
WHERE nv = 1 AND c_enrolment_date IS NOT NULL AND c_semester IS NOT NULL AND c_status IS NOT NULL
  AND length(c_semester) <= 20 AND length(c_status) <= 20
  AND student_id IN (SELECT student_id FROM late) AND course_id IN (SELECT course_id FROM courses_ok)
UNION ALL
SELECT DISTINCT 'payments', payment_id, student_id FROM pa JOIN pa_versions USING (payment_id)
WHERE nv = 1 AND c_payment_date IS NOT NULL AND NOT amount_missing AND abs(c_amount) < 10000000000
  AND coalesce(length(c_payment_method) <= 50, true)
  AND student_id IN (SELECT student_id FROM late) AND course_id IN (SELECT course_id FROM courses_ok)
