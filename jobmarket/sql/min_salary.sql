-- First number of each stored web offer's salary label.
SELECT id,
       CASE WHEN salaire_libelle = 'None' THEN NULL
            ELSE TRY_CAST(regexp_extract(salaire_libelle, '[0-9]+') AS BIGINT) END AS min_salary
FROM web_offres
