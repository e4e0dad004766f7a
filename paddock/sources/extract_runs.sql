-- Run extract for 2010-2023, in race and runner order.
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango, bamei, wakuban, umaban, barei, seibetsu_code, bataiju, zogen_fugo, zogen_sa, kishu_code, kishumei_ryakusho, chokyoshi_code, chokyoshimei_ryakusho, kakutei_chakujun, soha_time, kohan_3f, tansho_odds, tansho_ninkijun, corner_01_tsuka_juni, corner_02_tsuka_juni, corner_03_tsuka_juni, corner_04_tsuka_juni
FROM jvd_se
WHERE kaisai_nen BETWEEN '2010' AND '2023'
ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, umaban
