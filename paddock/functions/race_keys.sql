-- Race id, run id and race date of every run row.
SELECT s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango AS race_id,
  s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango || '_' || s.ketto_toroku_bango AS horse_race_id,
  CASE WHEN regexp_full_match(s.kaisai_nen || s.kaisai_tsukihi, '[0-9]{8}') THEN CAST(try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') AS DATE) END AS race_date,
  s.umaban
FROM jvd_se s
