-- Return of betting on every combination of the most popular starts, by listing all combinations.
WITH starts AS (
  SELECT s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango AS race_id,
    CAST(try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') AS DATE) AS race_date,
    s.umaban, s.ketto_toroku_bango, s.kishu_code, s.keibajo_code, s.soha_time, r.track_code,
    CASE WHEN r.track_code LIKE '1%' THEN r.babajotai_code_shiba ELSE r.babajotai_code_dirt END AS going,
    CASE WHEN regexp_full_match(trim(s.kakutei_chakujun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(s.kakutei_chakujun, ' ') AS DOUBLE) > 0 THEN CAST(trim(s.kakutei_chakujun, ' ') AS DOUBLE) END AS finish,
    CASE WHEN regexp_full_match(trim(s.tansho_ninkijun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(s.tansho_ninkijun, ' ') AS DOUBLE) > 0 THEN CAST(trim(s.tansho_ninkijun, ' ') AS DOUBLE) END AS popularity,
    CASE WHEN regexp_full_match(trim(s.tansho_odds, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(s.tansho_odds, ' ') AS DOUBLE) > 0 THEN CAST(trim(s.tansho_odds, ' ') AS DOUBLE) END / 10 AS odds,
    CASE WHEN regexp_full_match(trim(s.kohan_3f, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(s.kohan_3f, ' ') AS DOUBLE) > 0 THEN CAST(trim(s.kohan_3f, ' ') AS DOUBLE) END AS closing,
    CASE WHEN regexp_full_match(trim(s.bataiju, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(s.bataiju, ' ') AS DOUBLE) > 0 THEN CAST(trim(s.bataiju, ' ') AS DOUBLE) END AS weight,
    CASE WHEN regexp_full_match(trim(s.wakuban, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(s.wakuban, ' ') AS DOUBLE) > 0 THEN CAST(trim(s.wakuban, ' ') AS DOUBLE) END AS bracket,
    CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(trim(r.kyori, ' ') AS DOUBLE) > 0 THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END AS distance
  FROM (SELECT DISTINCT * FROM jvd_se) s
  JOIN (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, track_code, kyori, babajotai_code_shiba, babajotai_code_dirt FROM jvd_ra) r
    USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
  WHERE s.ijo_kubun_code IS DISTINCT FROM '1'
    AND regexp_full_match(s.kaisai_nen || s.kaisai_tsukihi, '[0-9]{8}')
    AND try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') IS NOT NULL
),
slots AS (
  SELECT kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id, bet_type, digits, width, slot_text
  FROM (SELECT DISTINCT * FROM jvd_hr), LATERAL (VALUES
    ('tansho', 2, 2, haraimodoshi_tansho_1),
    ('tansho', 2, 2, haraimodoshi_tansho_2),
    ('tansho', 2, 2, haraimodoshi_tansho_3),
    ('fukusho', 2, 2, haraimodoshi_fukusho_1),
    ('fukusho', 2, 2, haraimodoshi_fukusho_2),
    ('fukusho', 2, 2, haraimodoshi_fukusho_3),
    ('fukusho', 2, 2, haraimodoshi_fukusho_4),
    ('fukusho', 2, 2, haraimodoshi_fukusho_5),
    ('wakuren', 2, 1, haraimodoshi_wakuren_1),
    ('wakuren', 2, 1, haraimodoshi_wakuren_2),
    ('wakuren', 2, 1, haraimodoshi_wakuren_3),
    ('umaren', 4, 2, haraimodoshi_umaren_1),
    ('umaren', 4, 2, haraimodoshi_umaren_2),
    ('umaren', 4, 2, haraimodoshi_umaren_3),
    ('wide', 4, 2, haraimodoshi_wide_1),
    ('wide', 4, 2, haraimodoshi_wide_2),
    ('wide', 4, 2, haraimodoshi_wide_3),
    ('wide', 4, 2, haraimodoshi_wide_4),
    ('wide', 4, 2, haraimodoshi_wide_5),
    ('wide', 4, 2, haraimodoshi_wide_6),
    ('wide', 4, 2, haraimodoshi_wide_7),
    ('umatan', 4, 2, haraimodoshi_umatan_1),
    ('umatan', 4, 2, haraimodoshi_umatan_2),
    ('umatan', 4, 2, haraimodoshi_umatan_3),
    ('sanrenfuku', 6, 2, haraimodoshi_sanrenfuku_1),
    ('sanrenfuku', 6, 2, haraimodoshi_sanrenfuku_2),
    ('sanrenfuku', 6, 2, haraimodoshi_sanrenfuku_3),
    ('sanrentan', 6, 2, haraimodoshi_sanrentan_1),
    ('sanrentan', 6, 2, haraimodoshi_sanrentan_2),
    ('sanrentan', 6, 2, haraimodoshi_sanrentan_3)) v(bet_type, digits, width, slot_text)
),
paid AS (
  SELECT race_id, bet_type, CAST(substr(slot_text, digits + 1, 9) AS BIGINT) AS yen,
    [CAST(substr(slot_text, CAST(i * width + 1 AS INTEGER), width) AS INTEGER) for i in range(digits // width)] AS runners
  FROM slots WHERE regexp_full_match(slot_text, '[0-9]+') AND length(slot_text) > digits + 9
),
boxed AS (
  SELECT box_size, race_id, umaban, CAST(umaban AS INTEGER) AS number, CAST(bracket AS INTEGER) AS bracket
  FROM starts, range(1, 6) b(box_size) WHERE popularity BETWEEN 1 AND box_size
),
singles AS (SELECT box_size, race_id, [number] AS c FROM boxed),
pairs AS (
  SELECT a.box_size, a.race_id, [a.number, b.number] AS c, list_sort([a.bracket, b.bracket]) AS brackets, a.bracket IS NOT NULL AND b.bracket IS NOT NULL AS bracketed
  FROM boxed a JOIN boxed b ON a.box_size = b.box_size AND a.race_id = b.race_id AND a.umaban <> b.umaban
),
triples AS (
  SELECT p.box_size, p.race_id, list_append(p.c, b.number) AS c
  FROM pairs p JOIN boxed b ON p.box_size = b.box_size AND p.race_id = b.race_id AND NOT list_contains(p.c, b.number)
),
bets AS (
  SELECT t AS bet_type, box_size, race_id, c FROM singles, unnest(['tansho', 'fukusho']) u(t)
  UNION ALL SELECT t, box_size, race_id, c FROM pairs, unnest(['umaren', 'wide']) u(t) WHERE c[1] < c[2]
  UNION ALL SELECT DISTINCT 'wakuren', box_size, race_id, brackets FROM pairs WHERE bracketed
  UNION ALL SELECT 'umatan', box_size, race_id, c FROM pairs
  UNION ALL SELECT 'sanrenfuku', box_size, race_id, c FROM triples WHERE c[1] < c[2] AND c[2] < c[3]
  UNION ALL SELECT 'sanrentan', box_size, race_id, c FROM triples
),
stakes AS (
  SELECT bet_type, box_size, count(DISTINCT race_id) AS races, count(*) * 100 AS stake_yen
  FROM bets WHERE (race_id, bet_type) IN (SELECT (race_id, bet_type) FROM paid) GROUP BY ALL
),
returned AS (
  SELECT bet_type, box_size, sum(yen) AS yen
  FROM bets JOIN paid USING (race_id, bet_type)
  WHERE c = CASE WHEN bet_type IN ('umatan', 'sanrentan') THEN runners ELSE list_sort(runners) END GROUP BY ALL
)
SELECT bet_type, CAST(box_size AS INTEGER) AS box_size, races, stake_yen, CAST(coalesce(yen, 0) AS BIGINT) AS payout_yen, coalesce(yen, 0) / stake_yen * 100 AS roi
FROM stakes LEFT JOIN returned USING (bet_type, box_size)
