-- Per start: the horse's record before the race, from its starts on earlier dates.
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
pairs AS (
  SELECT a.race_id, a.umaban, b.finish, row(b.race_date, b.race_id, b.umaban) AS place
  FROM starts a JOIN starts b ON a.ketto_toroku_bango = b.ketto_toroku_bango AND b.race_date < a.race_date
),
record AS (
  SELECT race_id, umaban, count(*) AS n, count(*) FILTER (finish = 1) AS wins, avg(finish) AS mean_finish, max(place) AS place
  FROM pairs GROUP BY ALL
)
SELECT a.race_id, a.umaban, a.ketto_toroku_bango, a.race_date,
  coalesce(n, 0) AS starts_before, coalesce(wins, 0) AS wins_before, mean_finish AS avg_finish_before,
  CAST(a.race_date - p.race_date AS INTEGER) AS days_since_last,
  a.distance - p.distance AS distance_change, a.weight - p.weight AS weight_change, a.kishu_code <> p.kishu_code AS jockey_changed,
  CASE WHEN p.closing IS NOT NULL THEN 1 + (SELECT count(*) FROM starts o WHERE o.race_id = p.race_id AND o.closing < p.closing) END AS prev_last_3f_rank
FROM starts a
LEFT JOIN record USING (race_id, umaban)
LEFT JOIN starts p ON place = row(p.race_date, p.race_id, p.umaban)
