-- Typed, labelled runs joined to their races.
WITH t AS (
  SELECT
    s.*,
    s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango AS race_id,
    CASE WHEN regexp_full_match(s.kaisai_nen || s.kaisai_tsukihi, '[0-9]{8}') THEN CAST(try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') AS DATE) END AS race_date,
    CASE WHEN regexp_full_match(trim(s.kakutei_chakujun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(s.kakutei_chakujun, ' ') AS DOUBLE) END AS finish,
    CASE WHEN regexp_full_match(trim(s.tansho_ninkijun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(s.tansho_ninkijun, ' ') AS DOUBLE) END AS popularity,
    CASE WHEN regexp_full_match(trim(s.tansho_odds, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(s.tansho_odds, ' ') AS DOUBLE) END / 10 AS win_odds,
    CASE WHEN regexp_full_match(trim(s.corner_01_tsuka_juni, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(s.corner_01_tsuka_juni, ' ') AS DOUBLE) END AS c1,
    CASE WHEN regexp_full_match(trim(s.corner_04_tsuka_juni, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(s.corner_04_tsuka_juni, ' ') AS DOUBLE) END AS c4,
    CASE WHEN regexp_full_match(trim(r.shusso_tosu, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.shusso_tosu, ' ') AS DOUBLE) END AS n,
    CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END AS distance,
    CASE WHEN s.kakutei_chakujun = '01' THEN 1 ELSE 0 END AS win,
    CASE WHEN r.track_code LIKE '1%' THEN r.babajotai_code_shiba ELSE r.babajotai_code_dirt END AS baba_jotai,
    CASE WHEN r.track_code LIKE '1%' THEN '芝' WHEN r.track_code LIKE '2%' THEN 'ダート' ELSE 'その他' END AS track_type,
    CASE (CASE WHEN r.track_code LIKE '1%' THEN r.babajotai_code_shiba ELSE r.babajotai_code_dirt END)
      WHEN '1' THEN '良' WHEN '2' THEN '稍重' WHEN '3' THEN '重' WHEN '4' THEN '不良' WHEN '0' THEN '未設定' END AS track_condition,
    CASE s.keibajo_code WHEN '01' THEN '札幌' WHEN '02' THEN '函館' WHEN '03' THEN '福島' WHEN '04' THEN '新潟'
      WHEN '05' THEN '東京' WHEN '06' THEN '中山' WHEN '07' THEN '中京' WHEN '08' THEN '京都'
      WHEN '09' THEN '阪神' WHEN '10' THEN '小倉' END AS course_name,
    CASE WHEN CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END > 0 AND CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END <= 1400 THEN '短距離'
         WHEN CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END > 1400 AND CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END <= 2000 THEN '中距離'
         WHEN CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END > 2000 AND CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END <= 10000 THEN '長距離' END AS distance_category
  FROM jvd_se s
  JOIN jvd_ra r
    ON s.kaisai_nen = r.kaisai_nen AND s.kaisai_tsukihi = r.kaisai_tsukihi
   AND s.keibajo_code = r.keibajo_code AND s.race_bango = r.race_bango
)
SELECT race_id, ketto_toroku_bango, bamei, kishu_code, kishumei_ryakusho, kakutei_chakujun,
  CAST(win AS INTEGER) AS win, win_odds AS tansho_odds, popularity AS tansho_ninkijun, distance AS kyori,
  track_type, track_condition, course_name, distance_category
FROM t
