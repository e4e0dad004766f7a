-- Pedigree rows of the horses that ran in 2010-2023 (all horses when none ran).
WITH ran AS (SELECT DISTINCT ketto_toroku_bango FROM jvd_se WHERE kaisai_nen BETWEEN '2010' AND '2023' AND ketto_toroku_bango IS NOT NULL)
SELECT ketto_toroku_bango, trim(bamei, ' ') AS bamei, seinengappi, seibetsu_code,
  ketto_joho_01a AS sire_id, trim(ketto_joho_01b, ' ') AS sire_name,
  ketto_joho_02a AS dam_id, trim(ketto_joho_02b, ' ') AS dam_name,
  ketto_joho_03a AS broodmare_sire_id, trim(ketto_joho_03b, ' ') AS broodmare_sire_name
FROM jvd_um
WHERE ketto_toroku_bango IN (SELECT ketto_toroku_bango FROM ran) OR NOT EXISTS (SELECT 1 FROM ran)
