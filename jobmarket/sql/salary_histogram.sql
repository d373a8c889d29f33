-- Ten equal-width bins of the first number in the salary label, per contract label.
WITH v AS (
    SELECT type_contrat_libelle,
           CASE WHEN salaire_libelle = 'None' THEN NULL
                ELSE TRY_CAST(regexp_extract(salaire_libelle, '[0-9]+') AS BIGINT) END AS v
    FROM web_offres
), kept AS (
    SELECT * FROM v WHERE v IS NOT NULL
), bounds AS (
    SELECT min(v) AS lo, max(v) AS hi FROM kept
), binned AS (
    SELECT type_contrat_libelle,
           CASE WHEN hi = lo THEN 1
                ELSE least(1 + (CAST(v - lo AS HUGEINT) * 10) // CAST(hi - lo AS HUGEINT), 10) END AS bin,
           CAST(lo AS DOUBLE) AS lo,
           (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 10 AS width
    FROM kept, bounds
)
SELECT CAST(bin AS INTEGER) AS bin,
       lo + (bin - 1) * width AS bin_low,
       lo + (bin - 1) * width + width AS bin_high,
       type_contrat_libelle,
       count(*) AS n
FROM binned
GROUP BY bin, lo, width, type_contrat_libelle
