-- current applications: the result stated in DuckDB SQL over the raw tables, for comparison.
-- Ties on the latest load are settled by the other columns, greatest first, NULL lowest.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY app_id
      ORDER BY loaded_at DESC, candidate_id DESC NULLS LAST, role_level DESC NULLS LAST,
               applied_date DESC NULLS LAST, decision_date DESC NULLS LAST,
               expected_salary DESC NULLS LAST) AS rn
  FROM raw_applications WHERE app_id IS NOT NULL) ranked
WHERE rn = 1
