-- Races whose single win payout disagrees with the winner's recorded odds.
WITH h AS (SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, haraimodoshi_tansho_1 AS t1, haraimodoshi_tansho_2 AS t2, haraimodoshi_tansho_3 AS t3 FROM (SELECT DISTINCT * FROM jvd_hr)),
u AS (
  SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, t1 AS t FROM h UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, t2 FROM h UNION ALL SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, t3 FROM h
),
used AS (SELECT * FROM u WHERE t IS NOT NULL AND trim(t, ' ') <> ''),
one AS (
  SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, substr(min(t), 1, 2) AS runner, TRY_CAST(substr(min(t), 3, 9) AS BIGINT) AS payout_yen
  FROM used GROUP BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango HAVING count(*) = 1
),
runs AS (SELECT DISTINCT * FROM jvd_se),
m AS (
  SELECT one.*, r.tansho_odds, r.umaban IS NOT NULL AS matched
  FROM one LEFT JOIN runs r
    ON r.kaisai_nen = one.kaisai_nen AND r.kaisai_tsukihi = one.kaisai_tsukihi
   AND r.keibajo_code = one.keibajo_code AND r.race_bango = one.race_bango AND r.umaban = one.runner
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, runner, payout_yen, tansho_odds,
  CASE WHEN NOT matched THEN 'no_runner' ELSE 'odds_differ' END AS reason
FROM m
WHERE NOT matched
   OR NOT coalesce(regexp_full_match(tansho_odds, '[0-9]{4}') AND TRY_CAST(tansho_odds AS BIGINT) * 10 = payout_yen, false)
