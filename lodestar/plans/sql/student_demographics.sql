SELECT country, gender, count(*) AS students FROM dim_student GROUP BY country, gender
