-- Returns of nested jockey groups, each drawn towards the group above it.
WITH starts AS (
  SELECT s.kaisai_nen || s.kaisai_tsukihi || s.keibajo_code || s.race_bango AS race_id,
    CAST(try_strptime(s.kaisai_nen || s.kaisai_tsukihi, '%Y%m%d') AS DATE) AS race_date,
    s.umaban, s.ketto_toroku_bango, s.kishu_code, s.keibajo_code, s.soha_time, r.track_code, s.kakutei_chakujun,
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
rides AS (
  SELECT kishu_code,
    CASE keibajo_code WHEN '01' THEN '札幌' WHEN '02' THEN '函館' WHEN '03' THEN '福島' WHEN '04' THEN '新潟' WHEN '05' THEN '東京'
      WHEN '06' THEN '中山' WHEN '07' THEN '中京' WHEN '08' THEN '京都' WHEN '09' THEN '阪神' WHEN '10' THEN '小倉' END AS course_name,
    CASE WHEN track_code LIKE '1%' THEN '芝' WHEN track_code LIKE '2%' THEN 'ダート' ELSE 'その他' END AS track_type,
    CASE WHEN distance <= 1400 THEN '短距離' WHEN distance <= 2000 THEN '中距離' WHEN distance <= 10000 THEN '長距離' END AS distance_category,
    CASE WHEN kakutei_chakujun = '01' AND odds IS NOT NULL THEN 100 * odds ELSE 0 END AS r
  FROM starts
),
x AS (SELECT * FROM rides WHERE kishu_code IS NOT NULL AND course_name IS NOT NULL AND distance_category IS NOT NULL),
g0 AS (SELECT count(*) AS n, avg(r) AS m, avg(r) AS pooled FROM x HAVING count(*) > 0),
t1 AS (
  SELECT x.kishu_code, x.r, avg(x.r) OVER (PARTITION BY x.kishu_code) AS gm, p.n AS k, p.m AS pm, p.pooled AS pp
  FROM x JOIN g0 p ON true
),
a1 AS (SELECT kishu_code, count(*) AS n, avg(r) AS m, any_value(k) AS k, any_value(pm) AS pm, any_value(pp) AS pp FROM t1 GROUP BY kishu_code),
w1 AS (SELECT (SELECT sum((r - gm) * (r - gm)) FROM t1) / nullif(sum(n) - count(*), 0) AS w FROM a1),
b1 AS (
  SELECT any_value(w) AS w, greatest(0, coalesce((sum(n * (m - pm) * (m - pm)) - (count(*) - (SELECT count(*) FROM g0)) * any_value(w)) / nullif(sum(n) - sum(n * n / k), 0), 0)) AS b
  FROM a1, w1
),
g1 AS (SELECT kishu_code, n, m, CASE WHEN b = 0 THEN pp ELSE (b * n * m + w * pp) / (b * n + w) END AS pooled FROM a1, b1),
t2 AS (
  SELECT x.kishu_code, x.course_name, x.r, avg(x.r) OVER (PARTITION BY x.kishu_code, x.course_name) AS gm, p.n AS k, p.m AS pm, p.pooled AS pp
  FROM x JOIN g1 p ON x.kishu_code = p.kishu_code
),
a2 AS (SELECT kishu_code, course_name, count(*) AS n, avg(r) AS m, any_value(k) AS k, any_value(pm) AS pm, any_value(pp) AS pp FROM t2 GROUP BY kishu_code, course_name),
w2 AS (SELECT (SELECT sum((r - gm) * (r - gm)) FROM t2) / nullif(sum(n) - count(*), 0) AS w FROM a2),
b2 AS (
  SELECT any_value(w) AS w, greatest(0, coalesce((sum(n * (m - pm) * (m - pm)) - (count(*) - (SELECT count(*) FROM g1)) * any_value(w)) / nullif(sum(n) - sum(n * n / k), 0), 0)) AS b
  FROM a2, w2
),
g2 AS (SELECT kishu_code, course_name, n, m, CASE WHEN b = 0 THEN pp ELSE (b * n * m + w * pp) / (b * n + w) END AS pooled FROM a2, b2),
t3 AS (
  SELECT x.kishu_code, x.course_name, x.track_type, x.r, avg(x.r) OVER (PARTITION BY x.kishu_code, x.course_name, x.track_type) AS gm, p.n AS k, p.m AS pm, p.pooled AS pp
  FROM x JOIN g2 p ON x.kishu_code = p.kishu_code AND x.course_name = p.course_name
),
a3 AS (SELECT kishu_code, course_name, track_type, count(*) AS n, avg(r) AS m, any_value(k) AS k, any_value(pm) AS pm, any_value(pp) AS pp FROM t3 GROUP BY kishu_code, course_name, track_type),
w3 AS (SELECT (SELECT sum((r - gm) * (r - gm)) FROM t3) / nullif(sum(n) - count(*), 0) AS w FROM a3),
b3 AS (
  SELECT any_value(w) AS w, greatest(0, coalesce((sum(n * (m - pm) * (m - pm)) - (count(*) - (SELECT count(*) FROM g2)) * any_value(w)) / nullif(sum(n) - sum(n * n / k), 0), 0)) AS b
  FROM a3, w3
),
g3 AS (SELECT kishu_code, course_name, track_type, n, m, CASE WHEN b = 0 THEN pp ELSE (b * n * m + w * pp) / (b * n + w) END AS pooled FROM a3, b3),
t4 AS (
  SELECT x.kishu_code, x.course_name, x.track_type, x.distance_category, x.r, avg(x.r) OVER (PARTITION BY x.kishu_code, x.course_name, x.track_type, x.distance_category) AS gm, p.n AS k, p.m AS pm, p.pooled AS pp
  FROM x JOIN g3 p ON x.kishu_code = p.kishu_code AND x.course_name = p.course_name AND x.track_type = p.track_type
),
a4 AS (SELECT kishu_code, course_name, track_type, distance_category, count(*) AS n, avg(r) AS m, any_value(k) AS k, any_value(pm) AS pm, any_value(pp) AS pp FROM t4 GROUP BY kishu_code, course_name, track_type, distance_category),
w4 AS (SELECT (SELECT sum((r - gm) * (r - gm)) FROM t4) / nullif(sum(n) - count(*), 0) AS w FROM a4),
b4 AS (
  SELECT any_value(w) AS w, greatest(0, coalesce((sum(n * (m - pm) * (m - pm)) - (count(*) - (SELECT count(*) FROM g3)) * any_value(w)) / nullif(sum(n) - sum(n * n / k), 0), 0)) AS b
  FROM a4, w4
),
g4 AS (SELECT kishu_code, course_name, track_type, distance_category, n, m, CASE WHEN b = 0 THEN pp ELSE (b * n * m + w * pp) / (b * n + w) END AS pooled FROM a4, b4)
SELECT 0 AS level, NULL AS kishu_code, NULL AS course_name, NULL AS track_type, NULL AS distance_category, n AS rides, m AS roi, pooled AS pooled_roi FROM g0
UNION ALL
SELECT 1 AS level, kishu_code AS kishu_code, NULL AS course_name, NULL AS track_type, NULL AS distance_category, n AS rides, m AS roi, pooled AS pooled_roi FROM g1
UNION ALL
SELECT 2 AS level, kishu_code AS kishu_code, course_name AS course_name, NULL AS track_type, NULL AS distance_category, n AS rides, m AS roi, pooled AS pooled_roi FROM g2
UNION ALL
SELECT 3 AS level, kishu_code AS kishu_code, course_name AS course_name, track_type AS track_type, NULL AS distance_category, n AS rides, m AS roi, pooled AS pooled_roi FROM g3
UNION ALL
SELECT 4 AS level, kishu_code AS kishu_code, course_name AS course_name, track_type AS track_type, distance_category AS distance_category, n AS rides, m AS roi, pooled AS pooled_roi FROM g4
