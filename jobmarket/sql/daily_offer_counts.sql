-- Stored web offers per publication date.
SELECT date_publication, count(*) AS nb_offres
FROM web_offres
WHERE date_publication IS NOT NULL
GROUP BY date_publication
ORDER BY date_publication
