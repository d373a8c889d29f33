-- Extracted-skill rows whose offer is not stored.
SELECT * FROM competences_extraites
WHERE offre_id IS NOT NULL AND offre_id NOT IN (SELECT id FROM offres)
