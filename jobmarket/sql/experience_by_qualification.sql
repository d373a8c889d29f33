-- Stored web offers per known qualification and experience pair.
SELECT qualification_libelle, experience_libelle, count(*) AS n
FROM web_offres
WHERE qualification_libelle IS NOT NULL AND experience_libelle IS NOT NULL
GROUP BY qualification_libelle, experience_libelle
