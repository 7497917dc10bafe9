-- 70/15/15 by parsed start time (ties by delivered order); sizes floor(n*ratio) in double precision.
WITH kept AS (
    SELECT * FROM case_documents
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY doc_file, case_pos) = 1
),
e AS (
    SELECT case_id, doc_file, case_pos,
           CASE WHEN regexp_full_match(target.prediction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(target.prediction_start_time, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM kept
),
r AS (SELECT case_id, row_number() OVER (ORDER BY ts, doc_file, case_pos) - 1 AS rank, count(*) OVER () AS n
      FROM e WHERE ts IS NOT NULL)
SELECT case_id,
       CASE WHEN rank < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN rank < floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'valid' ELSE 'test' END AS split,
       rank
FROM r
