-- Work-study flag of each stored web offer.
SELECT id, coalesce(lower(type_contrat_libelle) IN ('alternance', 'apprentissage'), false) AS work_study
FROM web_offres
