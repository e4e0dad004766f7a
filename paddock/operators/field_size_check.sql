-- Races whose recorded starters differ from the runners delivered less scratchings.
WITH rk AS (SELECT DISTINCT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, shusso_tosu FROM jvd_ra),
c AS (
  SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango,
    count(DISTINCT umaban) AS runner_count,
    count(DISTINCT umaban) FILTER (WHERE ijo_kubun_code = '1') AS scratched_count
  FROM jvd_se GROUP BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango
),
j AS (
  SELECT rk.*, coalesce(c.runner_count, 0) AS runner_count, coalesce(c.scratched_count, 0) AS scratched_count
  FROM rk LEFT JOIN c USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, shusso_tosu, CAST(runner_count AS BIGINT) AS runner_count, CAST(scratched_count AS BIGINT) AS scratched_count
FROM j
WHERE CASE WHEN regexp_full_match(trim(shusso_tosu, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(shusso_tosu, ' ') AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(trim(shusso_tosu, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(shusso_tosu, ' ') AS DOUBLE) END <> runner_count - scratched_count
