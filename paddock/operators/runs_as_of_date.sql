-- The runs table as it stood on record date 20201231: newest version per run, deletions removed.
WITH c AS (
  SELECT DISTINCT * FROM (
    SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, wakuban, umaban, ketto_toroku_bango, bamei, seibetsu_code, barei, futan_juryo, bataiju, zogen_fugo, zogen_sa, kishu_code, kishumei_ryakusho, chokyoshi_code, chokyoshimei_ryakusho, ijo_kubun_code, kakutei_chakujun, soha_time, kohan_3f, tansho_odds, tansho_ninkijun, corner_01_tsuka_juni, corner_02_tsuka_juni, corner_03_tsuka_juni, corner_04_tsuka_juni, data_kubun, data_sakusei_nengappi, 0 AS src FROM jvd_se
    UNION ALL
    SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, wakuban, umaban, ketto_toroku_bango, bamei, seibetsu_code, barei, futan_juryo, bataiju, zogen_fugo, zogen_sa, kishu_code, kishumei_ryakusho, chokyoshi_code, chokyoshimei_ryakusho, ijo_kubun_code, kakutei_chakujun, soha_time, kohan_3f, tansho_odds, tansho_ninkijun, corner_01_tsuka_juni, corner_02_tsuka_juni, corner_03_tsuka_juni, corner_04_tsuka_juni, data_kubun, data_sakusei_nengappi, 1 AS src FROM jvd_se_feed
  ) WHERE data_sakusei_nengappi IS NULL OR data_sakusei_nengappi <= '20201231'
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, umaban
    ORDER BY coalesce(data_sakusei_nengappi, '') DESC, src DESC, coalesce(data_kubun, '') DESC) AS rn
  FROM c
)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, wakuban, umaban, ketto_toroku_bango, bamei, seibetsu_code, barei, futan_juryo, bataiju, zogen_fugo, zogen_sa, kishu_code, kishumei_ryakusho, chokyoshi_code, chokyoshimei_ryakusho, ijo_kubun_code, kakutei_chakujun, soha_time, kohan_3f, tansho_odds, tansho_ninkijun, corner_01_tsuka_juni, corner_02_tsuka_juni, corner_03_tsuka_juni, corner_04_tsuka_juni, data_kubun, data_sakusei_nengappi FROM r WHERE rn = 1 AND data_kubun <> '0'
