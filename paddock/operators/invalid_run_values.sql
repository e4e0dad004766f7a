-- Run rows with malformed result fields, and which fields.
WITH x AS (
  SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, umaban, ketto_toroku_bango,
    list_filter([CASE WHEN NOT coalesce(regexp_full_match(kakutei_chakujun, '[0-9]{2}'), false) THEN 'kakutei_chakujun' END, CASE WHEN NOT coalesce(regexp_full_match(tansho_odds, '[0-9]{4}'), false) THEN 'tansho_odds' END, CASE WHEN NOT coalesce(regexp_full_match(tansho_ninkijun, '[0-9]{2}'), false) THEN 'tansho_ninkijun' END,
                 CASE WHEN NOT coalesce(regexp_full_match(corner_01_tsuka_juni, '[0-9]{2}'), false) THEN 'corner_01_tsuka_juni' END, CASE WHEN NOT coalesce(regexp_full_match(corner_04_tsuka_juni, '[0-9]{2}'), false) THEN 'corner_04_tsuka_juni' END, CASE WHEN NOT coalesce(regexp_full_match(kohan_3f, '[0-9]{3}'), false) THEN 'kohan_3f' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM jvd_se
)
SELECT * FROM x WHERE len(bad_columns) > 0
