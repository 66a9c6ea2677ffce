-- current candidates: the result stated in DuckDB SQL over the raw tables, for comparison.
-- Ties on the latest load are settled by the other columns, greatest first, NULL lowest.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY candidate_id
      ORDER BY loaded_at DESC, full_name DESC NULLS LAST, source DESC NULLS LAST,
               profile_created_date DESC NULLS LAST) AS rn
  FROM raw_candidates WHERE candidate_id IS NOT NULL) ranked
WHERE rn = 1
