-- Race rows with an impossible date, distance, surface, going or field size.
WITH x AS (
  SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango,
    list_filter([
      CASE WHEN (CASE WHEN regexp_full_match(kaisai_nen || kaisai_tsukihi, '[0-9]{8}') THEN try_strptime(kaisai_nen || kaisai_tsukihi, '%Y%m%d') END) IS NULL THEN 'race_date' END,
      CASE WHEN NOT coalesce(regexp_full_match(kyori, '[0-9]{4}') AND TRY_CAST(kyori AS INTEGER) BETWEEN 1 AND 10000, false) THEN 'kyori' END,
      CASE WHEN NOT coalesce(regexp_full_match(track_code, '[0-9]{2}'), false) THEN 'track_code' END,
      CASE WHEN NOT coalesce((CASE WHEN track_code LIKE '1%' THEN babajotai_code_shiba ELSE babajotai_code_dirt END) IN ('0', '1', '2', '3', '4'), false) THEN 'baba_jotai' END,
      CASE WHEN NOT coalesce(regexp_full_match(shusso_tosu, '[0-9]{2}') AND shusso_tosu <> '00', false) THEN 'shusso_tosu' END
    ], lambda x: x IS NOT NULL) AS bad_columns
  FROM jvd_ra
)
SELECT * FROM x WHERE len(bad_columns) > 0
