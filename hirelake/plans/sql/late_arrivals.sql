-- late arrivals: the result stated in DuckDB SQL over the raw tables, for comparison.
SELECT * FROM (
  SELECT 'raw_candidates' AS source_table, candidate_id AS record_id, profile_created_date AS own_date,
         loaded_at, CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - profile_created_date AS BIGINT) AS lag_days
  FROM raw_candidates
  UNION ALL
  SELECT 'raw_applications', app_id, greatest(applied_date, decision_date), loaded_at,
         CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - greatest(applied_date, decision_date) AS BIGINT)
  FROM raw_applications
  UNION ALL
  SELECT 'raw_interviews', interview_id, interview_date, loaded_at,
         CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - interview_date AS BIGINT)
  FROM raw_interviews) t
WHERE lag_days > 30
