-- Rows of the first 100 cases by first appearance.
WITH firsts AS (SELECT case_id, min(row_no) AS first_row FROM feature_rows WHERE case_id IS NOT NULL GROUP BY case_id),
ranked AS (SELECT case_id, row_number() OVER (ORDER BY first_row, case_id) AS case_rank FROM firsts)
SELECT row_no, case_id, case_rank FROM feature_rows JOIN ranked USING (case_id) WHERE case_rank <= 100
