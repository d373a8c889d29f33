-- Stored offers per occupation and the share flagged hard to fill.
SELECT code_rome,
       count(*) AS n_offers,
       count(*) FILTER (WHERE offres_manque_candidats) AS n_forte,
       count(*) FILTER (WHERE offres_manque_candidats) / count(*) AS share_forte
FROM offres
GROUP BY code_rome
