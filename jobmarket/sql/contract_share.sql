-- Rows and share of all stored web offers per contract label.
SELECT type_contrat_libelle,
       count(*) AS n,
       CAST(round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / (SELECT count(*) FROM web_offres), 2) AS DOUBLE) AS pct
FROM web_offres
GROUP BY type_contrat_libelle
