-- Payout extract for 2010-2023: race key and the 30 undecoded slots.
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, haraimodoshi_tansho_1, haraimodoshi_tansho_2, haraimodoshi_tansho_3, haraimodoshi_fukusho_1, haraimodoshi_fukusho_2, haraimodoshi_fukusho_3, haraimodoshi_fukusho_4, haraimodoshi_fukusho_5, haraimodoshi_wakuren_1, haraimodoshi_wakuren_2, haraimodoshi_wakuren_3, haraimodoshi_umaren_1, haraimodoshi_umaren_2, haraimodoshi_umaren_3, haraimodoshi_wide_1, haraimodoshi_wide_2, haraimodoshi_wide_3, haraimodoshi_wide_4, haraimodoshi_wide_5, haraimodoshi_wide_6, haraimodoshi_wide_7, haraimodoshi_umatan_1, haraimodoshi_umatan_2, haraimodoshi_umatan_3, haraimodoshi_sanrenfuku_1, haraimodoshi_sanrenfuku_2, haraimodoshi_sanrenfuku_3, haraimodoshi_sanrentan_1, haraimodoshi_sanrentan_2, haraimodoshi_sanrentan_3
FROM jvd_hr
WHERE kaisai_nen BETWEEN '2010' AND '2023'
ORDER BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango
