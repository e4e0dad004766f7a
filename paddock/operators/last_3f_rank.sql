-- Rank of each runner's final-600-metre time within its race.
WITH x AS (
  SELECT s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango AS race_id, s.umaban, s.ketto_toroku_bango,
    CASE WHEN CASE WHEN regexp_full_match(trim(s.kohan_3f, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(s.kohan_3f, ' ') AS DOUBLE) END / 10 > 0 THEN CASE WHEN regexp_full_match(trim(s.kohan_3f, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(s.kohan_3f, ' ') AS DOUBLE) END / 10 END AS last_3f
  FROM jvd_se s
)
SELECT race_id, umaban, ketto_toroku_bango, last_3f,
  CASE WHEN last_3f IS NOT NULL THEN CAST(rank() OVER (PARTITION BY race_id ORDER BY last_3f ASC NULLS LAST) AS INTEGER) END AS last_3f_rank
FROM x
