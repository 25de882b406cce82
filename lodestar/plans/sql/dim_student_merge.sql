SELECT * FROM dim_student
UNION ALL
SELECT (SELECT coalesce(max(student_key), 0) FROM dim_student) + CAST(row_number() OVER (ORDER BY student_id) AS BIGINT),
    student_id, full_name, gender, country
FROM next_ok WHERE student_id NOT IN (SELECT student_id FROM dim_student)
