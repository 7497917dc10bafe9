-- First floor(0.8 n) cases in delivered order train, the rest are forecast.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
r AS (SELECT case_id, row_number() OVER (ORDER BY doc_file, case_pos) - 1 AS position, count(*) OVER () AS n FROM kept)
SELECT case_id, CASE WHEN position < floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'forecast' END AS role, position
FROM r
