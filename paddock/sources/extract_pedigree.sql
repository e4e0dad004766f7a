-- Pedigree extract with trimmed names.
SELECT ketto_toroku_bango, trim(bamei, ' ') AS bamei, seinengappi, seibetsu_code,
  ketto_joho_01a AS sire_id, trim(ketto_joho_01b, ' ') AS sire_name,
  ketto_joho_02a AS dam_id, trim(ketto_joho_02b, ' ') AS dam_name,
  ketto_joho_03a AS broodmare_sire_id, trim(ketto_joho_03b, ' ') AS broodmare_sire_name
FROM jvd_um
