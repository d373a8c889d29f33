-- Stored web offers with a known qualification and experience.
SELECT * FROM web_offres WHERE qualification_libelle IS NOT NULL AND experience_libelle IS NOT NULL
