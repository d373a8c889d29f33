-- Short contract code of each stored web offer.
SELECT id,
       CASE lower(type_contrat_libelle)
            WHEN 'cdi' THEN 'CDI' WHEN 'cdd' THEN 'CDD'
            WHEN 'alternance' THEN 'ALT' WHEN 'apprentissage' THEN 'ALT'
            WHEN 'stage' THEN 'STG' WHEN 'interim' THEN 'MIS' WHEN 'intérim' THEN 'MIS'
            WHEN 'freelance' THEN 'LIB' END AS code
FROM web_offres
