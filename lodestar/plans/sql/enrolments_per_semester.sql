SELECT semester, count(*) AS total_enrolments FROM fact GROUP BY semester ORDER BY semester
