-- raw category values: the result stated in DuckDB SQL over the raw tables, for comparison.
SELECT 'raw_candidates' AS source_table, 'source' AS column_name, source AS value,
       count(*) AS rows, true AS accepted
FROM raw_candidates GROUP BY source
UNION ALL
SELECT 'raw_applications', 'role_level', role_level, count(*),
       coalesce(role_level IN ('Junior', 'Senior', 'Executive'), false)
FROM raw_applications GROUP BY role_level
UNION ALL
SELECT 'raw_interviews', 'outcome', outcome, count(*),
       coalesce(outcome IN ('Passed', 'Rejected', 'No Show'), false)
FROM raw_interviews GROUP BY outcome
