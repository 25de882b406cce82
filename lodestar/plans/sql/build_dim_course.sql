SELECT * FROM dim_course
