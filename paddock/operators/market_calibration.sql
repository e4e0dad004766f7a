-- Wins and return per popularity rank against the wins that the odds imply.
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
books AS (
  SELECT race_id, sum(1 / odds) AS book FROM starts GROUP BY race_id HAVING count(*) = count(odds)
)
SELECT popularity, count(*) AS starts, count(*) FILTER (finish = 1) AS win_count, sum(1 / odds / book) AS expected_wins,
  count(*) FILTER (finish = 1) / count(*) * 100 AS win_rate, sum(1 / odds / book) / count(*) * 100 AS expected_win_rate,
  coalesce(sum(odds) FILTER (finish = 1), 0) / count(*) * 100 AS roi
FROM starts JOIN books USING (race_id)
WHERE popularity IS NOT NULL
GROUP BY popularity
