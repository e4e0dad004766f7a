-- Runs whose race row is missing.
SELECT s.kaisai_nen, s.kaisai_tsukihi, s.keibajo_code, s.race_bango, s.umaban, s.ketto_toroku_bango
FROM jvd_se s
WHERE NOT EXISTS (
  SELECT 1 FROM jvd_ra r
  WHERE r.kaisai_nen = s.kaisai_nen AND r.kaisai_tsukihi = s.kaisai_tsukihi
    AND r.keibajo_code = s.keibajo_code AND r.race_bango = s.race_bango
)
