-- Race extract for 2010-2023, in race-key order.
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, kyori, track_code, tenko_code,
  CASE WHEN track_code LIKE '1%' THEN babajotai_code_shiba ELSE babajotai_code_dirt END AS baba_jotai,
  shusso_tosu, grade_code, juryo_shubetsu_code
FROM jvd_ra
WHERE kaisai_nen BETWEEN '2010' AND '2023'
ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango
