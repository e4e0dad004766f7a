-- Race keys delivered more than once: copies and distinct versions.
WITH v AS (SELECT *, count(*) AS c FROM jvd_ra GROUP BY ALL)
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango HAVING sum(c) >= 2
