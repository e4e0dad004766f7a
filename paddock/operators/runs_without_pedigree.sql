-- Horses that ran but have no pedigree row.
SELECT ketto_toroku_bango, count(*) AS run_count
FROM jvd_se s
WHERE ketto_toroku_bango IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM jvd_um u WHERE u.ketto_toroku_bango = s.ketto_toroku_bango)
GROUP BY ketto_toroku_bango
