-- Per start: time against earlier winning times on the same course and going, and the horse's earlier figures.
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
timed AS (
  SELECT *, CASE WHEN track_code LIKE '1%' THEN 'turf' WHEN track_code LIKE '2%' THEN 'dirt' ELSE 'other' END AS surface,
    CASE WHEN regexp_full_match(soha_time, '[0-9]{4}') AND soha_time <> '0000' AND substr(soha_time, 2, 2) < '60'
      THEN CAST(substr(soha_time, 1, 1) AS DOUBLE) * 60 + CAST(substr(soha_time, 2, 3) AS DOUBLE) / 10 END AS t
  FROM starts
),
figures AS (
  SELECT a.race_id, a.umaban, a.ketto_toroku_bango, a.race_date, count(w.t) AS standard_winners, avg(w.t) AS standard_time, avg(w.t) / any_value(a.t) * 100 AS speed_figure
  FROM timed a LEFT JOIN timed w ON w.keibajo_code = a.keibajo_code AND w.surface = a.surface AND w.distance = a.distance AND w.going = a.going
    AND w.race_date < a.race_date AND w.finish = 1
  GROUP BY ALL
)
SELECT a.race_id, a.umaban, a.ketto_toroku_bango, a.race_date, a.standard_winners, a.standard_time, a.speed_figure,
  (SELECT p.speed_figure FROM figures p WHERE p.ketto_toroku_bango = a.ketto_toroku_bango AND p.race_date < a.race_date
   ORDER BY p.race_date DESC, p.race_id DESC, p.umaban DESC LIMIT 1) AS prev_speed_figure,
  (SELECT max(p.speed_figure) FROM figures p WHERE p.ketto_toroku_bango = a.ketto_toroku_bango AND p.race_date < a.race_date) AS best_speed_before
FROM figures a
