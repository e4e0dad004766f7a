-- Payout slots decoded into one row per paid combination.
WITH h AS (SELECT DISTINCT kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id, * FROM jvd_hr),
l AS (
  SELECT race_id, 'tansho' AS bet_type, 1 AS slot, haraimodoshi_tansho_1 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'tansho' AS bet_type, 2 AS slot, haraimodoshi_tansho_2 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'tansho' AS bet_type, 3 AS slot, haraimodoshi_tansho_3 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'fukusho' AS bet_type, 1 AS slot, haraimodoshi_fukusho_1 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'fukusho' AS bet_type, 2 AS slot, haraimodoshi_fukusho_2 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'fukusho' AS bet_type, 3 AS slot, haraimodoshi_fukusho_3 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'fukusho' AS bet_type, 4 AS slot, haraimodoshi_fukusho_4 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'fukusho' AS bet_type, 5 AS slot, haraimodoshi_fukusho_5 AS text, 2 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wakuren' AS bet_type, 1 AS slot, haraimodoshi_wakuren_1 AS text, 2 AS cd, 1 AS rd FROM h
  UNION ALL SELECT race_id, 'wakuren' AS bet_type, 2 AS slot, haraimodoshi_wakuren_2 AS text, 2 AS cd, 1 AS rd FROM h
  UNION ALL SELECT race_id, 'wakuren' AS bet_type, 3 AS slot, haraimodoshi_wakuren_3 AS text, 2 AS cd, 1 AS rd FROM h
  UNION ALL SELECT race_id, 'umaren' AS bet_type, 1 AS slot, haraimodoshi_umaren_1 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'umaren' AS bet_type, 2 AS slot, haraimodoshi_umaren_2 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'umaren' AS bet_type, 3 AS slot, haraimodoshi_umaren_3 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wide' AS bet_type, 1 AS slot, haraimodoshi_wide_1 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wide' AS bet_type, 2 AS slot, haraimodoshi_wide_2 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wide' AS bet_type, 3 AS slot, haraimodoshi_wide_3 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wide' AS bet_type, 4 AS slot, haraimodoshi_wide_4 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wide' AS bet_type, 5 AS slot, haraimodoshi_wide_5 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wide' AS bet_type, 6 AS slot, haraimodoshi_wide_6 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'wide' AS bet_type, 7 AS slot, haraimodoshi_wide_7 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'umatan' AS bet_type, 1 AS slot, haraimodoshi_umatan_1 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'umatan' AS bet_type, 2 AS slot, haraimodoshi_umatan_2 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'umatan' AS bet_type, 3 AS slot, haraimodoshi_umatan_3 AS text, 4 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'sanrenfuku' AS bet_type, 1 AS slot, haraimodoshi_sanrenfuku_1 AS text, 6 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'sanrenfuku' AS bet_type, 2 AS slot, haraimodoshi_sanrenfuku_2 AS text, 6 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'sanrenfuku' AS bet_type, 3 AS slot, haraimodoshi_sanrenfuku_3 AS text, 6 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'sanrentan' AS bet_type, 1 AS slot, haraimodoshi_sanrentan_1 AS text, 6 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'sanrentan' AS bet_type, 2 AS slot, haraimodoshi_sanrentan_2 AS text, 6 AS cd, 2 AS rd FROM h
  UNION ALL SELECT race_id, 'sanrentan' AS bet_type, 3 AS slot, haraimodoshi_sanrentan_3 AS text, 6 AS cd, 2 AS rd FROM h
),
u AS (SELECT *, regexp_full_match(text, '[0-9]+') AND length(text) > cd + 9 AS fits FROM l WHERE text IS NOT NULL AND trim(text, ' ') <> '')
SELECT race_id, bet_type, CAST(slot AS INTEGER) AS slot,
  CASE WHEN fits THEN list_transform(range(0, cd // rd), lambda i: CAST(substr(text, i * rd + 1, rd) AS INTEGER)) END AS runners,
  CASE WHEN fits THEN CAST(substr(text, cd + 1, 9) AS BIGINT) END AS payout_yen,
  CASE WHEN fits THEN TRY_CAST(substr(text, cd + 10) AS INTEGER) END AS popularity
FROM u
