-- Per horse's first start: how its relatives did at theirs on earlier dates.
WITH starts AS (
  SELECT s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango AS race_id,
    CAST(try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') AS DATE) AS race_date, s.umaban, s.ketto_toroku_bango AS horse,
    CASE WHEN regexp_full_match(trim(s.kakutei_chakujun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(s.kakutei_chakujun, ' ') AS DOUBLE) > 0 THEN CAST(trim(s.kakutei_chakujun, ' ') AS DOUBLE) END AS finish
  FROM (SELECT DISTINCT * FROM jvd_se) s
  SEMI JOIN jvd_ra USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE s.ijo_kubun_code IS DISTINCT FROM '1'
    AND regexp_full_match(s.kaisai_nen || s.kaisai_tsukihi, '[0-9]{8}')
    AND try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') IS NOT NULL
),
debuts AS (
  SELECT * FROM starts QUALIFY row_number() OVER (PARTITION BY horse ORDER BY race_date, race_id, umaban) = 1
),
parents AS (
  SELECT DISTINCT ketto_toroku_bango AS horse, ketto_joho_01a AS sire, ketto_joho_02a AS dam, ketto_joho_03a AS broodmare_sire FROM jvd_um
),
known AS (SELECT * FROM debuts LEFT JOIN parents USING (horse)),
pairs AS (
  SELECT a.horse, 'sire' AS role, b.finish FROM known a JOIN known b ON a.sire = b.sire AND b.race_date < a.race_date AND trim(a.sire, ' 　') <> ''
  UNION ALL
  SELECT a.horse, 'dam' AS role, b.finish FROM known a JOIN known b ON a.dam = b.dam AND b.race_date < a.race_date AND trim(a.dam, ' 　') <> ''
  UNION ALL
  SELECT a.horse, 'broodmare_sire' AS role, b.finish FROM known a JOIN known b ON a.broodmare_sire = b.broodmare_sire AND b.race_date < a.race_date AND trim(a.broodmare_sire, ' 　') <> ''
)
SELECT d.horse AS ketto_toroku_bango, race_id, umaban, race_date,
  count(*) FILTER (role = 'sire') AS sire_debuts,
  count(*) FILTER (role = 'sire' AND p.finish = 1) / nullif(count(*) FILTER (role = 'sire'), 0) * 100 AS sire_win_rate,
  count(*) FILTER (role = 'dam') AS dam_debuts,
  count(*) FILTER (role = 'dam' AND p.finish = 1) / nullif(count(*) FILTER (role = 'dam'), 0) * 100 AS dam_win_rate,
  count(*) FILTER (role = 'broodmare_sire') AS broodmare_sire_debuts,
  count(*) FILTER (role = 'broodmare_sire' AND p.finish = 1) / nullif(count(*) FILTER (role = 'broodmare_sire'), 0) * 100 AS broodmare_sire_win_rate
FROM debuts d LEFT JOIN pairs p USING (horse) GROUP BY ALL
