, both_extracts AS (
    SELECT a.student_id AS a_id, b.student_id AS b_id, a.full_name AS a_name, b.full_name AS b_name, a.gender AS a_gender,
        b.gender AS b_gender, a.country AS a_country, b.country AS b_country,
        a.student_id IS NOT NULL AND b.student_id IS NOT NULL AND a.full_name IS NOT DISTINCT FROM b.full_name
            AND a.gender IS NOT DISTINCT FROM b.gender AND a.country IS NOT DISTINCT FROM b.country AS same
    FROM dim_student a FULL JOIN next_ok b USING (student_id)
)
SELECT a_id, 1, a_name, a_gender, a_country, 1, CASE WHEN same THEN 2 ELSE 1 END, same FROM both_extracts WHERE a_id IS NOT NULL
UNION ALL
SELECT b_id, CASE WHEN a_id IS NULL THEN 1 ELSE 2 END, b_name, b_gender, b_country, 2, 2, true
FROM both_extracts WHERE b_id IS NOT NULL AND NOT same
