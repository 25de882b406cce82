, nx AS (
    SELECT *,
        CASE WHEN NOT coalesce(upper(trim(first_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN first_name END AS c_first_name,
        CASE WHEN NOT coalesce(upper(trim(last_name)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN last_name END AS c_last_name,
        CASE WHEN NOT coalesce(upper(trim(gender)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN gender END AS c_gender,
        CASE WHEN NOT coalesce(upper(trim(country)) IN ('', 'NA', 'N/A', 'NULL', 'NAN', 'NONE'), true) THEN country END AS c_country
    FROM students_next
), nx_versions AS (
    SELECT student_id, count(*) AS nv
    FROM (SELECT DISTINCT student_id, first_name, last_name, date_of_birth, gender, country FROM students_next)
    GROUP BY student_id
), next_ok AS (
    SELECT DISTINCT nx.student_id, c_first_name || ' ' || c_last_name AS full_name, c_gender AS gender, c_country AS country
    FROM nx JOIN nx_versions USING (student_id)
    WHERE nv = 1 AND nx.student_id IS NOT NULL AND c_first_name IS NOT NULL AND c_last_name IS NOT NULL
      AND length(c_first_name) <= 100 AND length(c_last_name) <= 100
      AND coalesce(length(c_gender) <= 20, true) AND coalesce(length(c_country) <= 100, true)
), pairs AS (
    SELECT d.student_id, 'full_name' AS column_name, d.full_name AS dim_value, n.full_name AS source_value
    FROM dim_student d JOIN next_ok n USING (student_id)
    UNION ALL
    SELECT d.student_id, 'gender', d.gender, n.gender FROM dim_student d JOIN next_ok n USING (student_id)
    UNION ALL
    SELECT d.student_id, 'country', d.country, n.country FROM dim_student d JOIN next_ok n USING (student_id)
)
SELECT * FROM pairs WHERE dim_value IS DISTINCT FROM source_value
