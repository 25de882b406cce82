SELECT * FROM dim_student
