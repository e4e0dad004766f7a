-- Per run: the jockey-by-course rides, wins, winning odds and return from earlier race days only.
WITH t AS (
  SELECT
    s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango AS race_id,
    s.umaban, s.ketto_toroku_bango, s.kishu_code, s.kishumei_ryakusho,
    CASE s.keibajo_code WHEN '01' THEN '札幌' WHEN '02' THEN '函館' WHEN '03' THEN '福島' WHEN '04' THEN '新潟'
      WHEN '05' THEN '東京' WHEN '06' THEN '中山' WHEN '07' THEN '中京' WHEN '08' THEN '京都'
      WHEN '09' THEN '阪神' WHEN '10' THEN '小倉' END AS course_name,
    CASE WHEN r.track_code LIKE '1%' THEN '芝' WHEN r.track_code LIKE '2%' THEN 'ダート' ELSE 'その他' END AS track_type,
    CASE WHEN d > 0 AND d <= 1400 THEN '短距離' WHEN d > 1400 AND d <= 2000 THEN '中距離'
         WHEN d > 2000 AND d <= 10000 THEN '長距離' END AS distance_category,
    CASE WHEN regexp_full_match(s.kaisai_nen || s.kaisai_tsukihi, '[0-9]{8}')
         THEN CAST(try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') AS DATE) END AS race_date,
    CASE WHEN s.kakutei_chakujun = '01' THEN 1 ELSE 0 END AS win,
    CASE WHEN regexp_full_match(trim(s.tansho_odds, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(s.tansho_odds, ' ') AS DOUBLE) END AS odds
  FROM jvd_se s
  JOIN jvd_ra r
    ON s.kaisai_nen = r.kaisai_nen AND s.kaisai_tsukihi = r.kaisai_tsukihi
   AND s.keibajo_code = r.keibajo_code AND s.race_bango = r.race_bango
  CROSS JOIN LATERAL (
    SELECT CASE WHEN regexp_full_match(trim(r.kyori, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trim(r.kyori, ' ') AS DOUBLE) END AS d
  ) k
),
p AS (
  SELECT a.race_id, a.umaban, a.ketto_toroku_bango, a.kishu_code, a.kishumei_ryakusho, a.course_name,
    a.track_type, a.distance_category, a.race_date,
    CASE WHEN a.kishu_code IS NULL OR a.kishumei_ryakusho IS NULL OR a.course_name IS NULL
              OR a.distance_category IS NULL OR a.race_date IS NULL THEN NULL
         ELSE (SELECT count(*) FROM t b WHERE b.kishu_code = a.kishu_code AND b.kishumei_ryakusho = a.kishumei_ryakusho
                 AND b.course_name = a.course_name AND b.track_type = a.track_type
                 AND b.distance_category = a.distance_category AND b.race_date < a.race_date) END AS prior_rides,
    CASE WHEN a.kishu_code IS NULL OR a.kishumei_ryakusho IS NULL OR a.course_name IS NULL
              OR a.distance_category IS NULL OR a.race_date IS NULL THEN NULL
         ELSE (SELECT coalesce(sum(b.win), 0) FROM t b WHERE b.kishu_code = a.kishu_code AND b.kishumei_ryakusho = a.kishumei_ryakusho
                 AND b.course_name = a.course_name AND b.track_type = a.track_type
                 AND b.distance_category = a.distance_category AND b.race_date < a.race_date) END AS prior_wins,
    CASE WHEN a.kishu_code IS NULL OR a.kishumei_ryakusho IS NULL OR a.course_name IS NULL
              OR a.distance_category IS NULL OR a.race_date IS NULL THEN NULL
         ELSE (SELECT coalesce(sum(CASE WHEN b.win = 1 THEN b.odds END), 0) / 10 FROM t b
               WHERE b.kishu_code = a.kishu_code AND b.kishumei_ryakusho = a.kishumei_ryakusho
                 AND b.course_name = a.course_name AND b.track_type = a.track_type
                 AND b.distance_category = a.distance_category AND b.race_date < a.race_date) END AS prior_win_odds_sum
  FROM t a
)
SELECT race_id, umaban, ketto_toroku_bango, kishu_code, kishumei_ryakusho, course_name, track_type, distance_category,
  race_date, CAST(prior_rides AS BIGINT) AS prior_rides, CAST(prior_wins AS BIGINT) AS prior_wins,
  CAST(prior_win_odds_sum AS DOUBLE) AS prior_win_odds_sum,
  CASE WHEN prior_rides >= 10 THEN prior_win_odds_sum / prior_rides * 100 END AS prior_roi
FROM p
