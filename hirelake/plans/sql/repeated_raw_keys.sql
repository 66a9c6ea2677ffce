-- repeated raw keys: the result stated in DuckDB SQL over the raw tables, for comparison.
SELECT 'raw_candidates' AS source_table, candidate_id AS record_id, count(*) AS copies,
       count(DISTINCT (candidate_id, full_name, source, profile_created_date)) AS versions
FROM raw_candidates WHERE candidate_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'raw_applications', app_id, count(*),
       count(DISTINCT (app_id, candidate_id, role_level, applied_date, decision_date, expected_salary))
FROM raw_applications WHERE app_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'raw_interviews', interview_id, count(*),
       count(DISTINCT (interview_id, app_id, interview_date, outcome))
FROM raw_interviews WHERE interview_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
