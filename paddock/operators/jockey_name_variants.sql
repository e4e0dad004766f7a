-- Jockey codes with more than one spelling of the short name.
WITH d AS (SELECT DISTINCT kishu_code, kishumei_ryakusho FROM jvd_se WHERE kishu_code IS NOT NULL AND kishumei_ryakusho IS NOT NULL),
v AS (SELECT kishu_code, count(*) AS spelling_count, list_sort(list(kishumei_ryakusho)) AS spellings FROM d GROUP BY kishu_code HAVING count(*) >= 2),
r AS (SELECT kishu_code, count(*) AS ride_count FROM jvd_se WHERE kishu_code IS NOT NULL GROUP BY kishu_code)
SELECT v.kishu_code, v.spelling_count, v.spellings, r.ride_count FROM v JOIN r USING (kishu_code)
