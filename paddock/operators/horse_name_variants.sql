-- Horses with more than one spelling of their name.
WITH d AS (SELECT DISTINCT ketto_toroku_bango, bamei FROM jvd_se WHERE ketto_toroku_bango IS NOT NULL AND bamei IS NOT NULL)
SELECT ketto_toroku_bango, count(*) AS spelling_count, list_sort(list(bamei)) AS spellings
FROM d GROUP BY ketto_toroku_bango HAVING count(*) >= 2
