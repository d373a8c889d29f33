-- Department from the bracketed postcode of each stored web offer's place label.
SELECT id,
       CASE WHEN regexp_matches(lieu_travail_libelle, '\(([0-9]{5,6})\)')
                 THEN left(regexp_extract(lieu_travail_libelle, '\(([0-9]{5,6})\)', 1),
                           length(regexp_extract(lieu_travail_libelle, '\(([0-9]{5,6})\)', 1)) - 3)
            WHEN regexp_matches(lieu_travail_libelle, '\(([0-9]{2,3})\)')
                 THEN regexp_extract(lieu_travail_libelle, '\(([0-9]{2,3})\)', 1)
       END AS code
FROM web_offres
