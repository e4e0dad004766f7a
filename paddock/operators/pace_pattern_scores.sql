-- Next-race results and a score per previous-race pace pattern.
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
),
st AS (
  SELECT *,
    CASE WHEN n = 0 THEN NULL ELSE (c4 - finish) / n END AS up_rate,
    CASE WHEN c1 <= 3 THEN '先行'
         WHEN c1 > 3 AND n <> 0 AND (c4 - finish) / n > 0.2 THEN '差し'
         WHEN c1 > 3 AND n <> 0 AND (c4 - finish) / n <= 0.2 THEN '追込'
         WHEN c1 > 3 AND n = 0 AND c4 - finish > 0 THEN '差し'
         WHEN c1 > 3 AND n = 0 AND c4 - finish < 0 THEN '追込'
         ELSE '不明' END AS running_style
  FROM t
),
pa AS (
  SELECT *,
    CASE WHEN lead_avg < race_n / 2 THEN 'スロー' WHEN lead_avg >= race_n / 2 THEN 'ハイ' ELSE '不明' END AS pace_type
  FROM (
    SELECT *,
      avg(CASE WHEN running_style = '先行' THEN finish END) OVER (PARTITION BY race_id) AS lead_avg,
      min(n) OVER (PARTITION BY race_id) AS race_n
    FROM st
  )
),
adv AS (
  SELECT *,
    CASE WHEN running_style = '先行' AND pace_type = 'スロー' THEN '有利'
         WHEN running_style = '差し' AND pace_type = 'ハイ' THEN '有利'
         WHEN running_style = '先行' AND pace_type = 'ハイ' THEN '不利'
         WHEN running_style = '差し' AND pace_type = 'スロー' THEN '不利'
         ELSE '中立' END AS pace_advantage
  FROM pa
),
prev AS (
  SELECT *,
    lag(race_id) OVER w AS prev_race_id,
    lag(finish) OVER w AS prev_finish_pos,
    lag(pace_advantage) OVER w AS prev_pace_advantage
  FROM adv
  WINDOW w AS (PARTITION BY ketto_toroku_bango ORDER BY race_date ASC NULLS LAST, race_id)
),
pd AS (
  SELECT *,
    CASE WHEN prev_finish_pos <= 3 THEN '好走' WHEN prev_finish_pos <= 5 THEN '凡走'
         WHEN prev_finish_pos > 5 THEN '大敗' ELSE '不明' END AS prev_performance
  FROM prev
),
pdp AS (
  SELECT *,
    CASE WHEN prev_pace_advantage = '不利' AND prev_performance = '大敗' THEN '展開不利→大敗'
         WHEN prev_pace_advantage = '不利' AND prev_performance = '凡走' THEN '展開不利→凡走'
         WHEN prev_pace_advantage = '不利' AND prev_performance = '好走' THEN '展開不利→好走'
         WHEN prev_pace_advantage = '有利' AND prev_performance = '大敗' THEN '展開有利→大敗'
         WHEN prev_pace_advantage = '有利' AND prev_performance = '好走' THEN '展開有利→好走'
         ELSE '中立' END AS prev_pattern
  FROM pd
),
x AS (
  SELECT prev_pattern, CASE WHEN regexp_full_match(trim(kakutei_chakujun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(kakutei_chakujun, ' ') AS DOUBLE) END AS f, CASE WHEN regexp_full_match(trim(tansho_ninkijun, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tansho_ninkijun, ' ') AS DOUBLE) END AS p, CASE WHEN regexp_full_match(trim(tansho_odds, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(tansho_odds, ' ') AS DOUBLE) END AS o FROM pdp
),
g AS (
  SELECT prev_pattern, count(*) AS race_count,
    count(*) FILTER (WHERE f = 1) AS win_count,
    count(*) FILTER (WHERE f <= 3) AS top3_count,
    count(*) FILTER (WHERE f < p) AS over_popularity_count,
    CAST(COALESCE(sum(CASE WHEN f = 1 AND o IS NOT NULL THEN o / 10 END), 0) AS DOUBLE) AS ws,
    avg(p) AS avg_popularity
  FROM x GROUP BY prev_pattern
)
SELECT prev_pattern, race_count, win_count, top3_count, over_popularity_count,
  g.ws AS win_odds_sum, avg_popularity,
  win_count / race_count * 100 AS win_rate,
  top3_count / race_count * 100 AS top3_rate,
  over_popularity_count / race_count * 100 AS over_popularity_rate,
  g.ws / race_count * 100 AS roi,
  (g.ws / race_count * 100 - 100) / 20 + (over_popularity_count / race_count * 100 - 50) / 10 AS score
FROM g
