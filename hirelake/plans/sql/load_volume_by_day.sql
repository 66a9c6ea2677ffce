-- load volume by day: the result stated in DuckDB SQL over the raw tables, for comparison.
SELECT 'raw_candidates' AS source_table, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
       count(*) AS row_count, count(DISTINCT candidate_id) AS distinct_ids
FROM raw_candidates GROUP BY 2
UNION ALL
SELECT 'raw_applications', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT app_id)
FROM raw_applications GROUP BY 2
UNION ALL
SELECT 'raw_interviews', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT interview_id)
FROM raw_interviews GROUP BY 2
