-- Extracted-skill rows kept by a cascading delete on the offer key.
SELECT * FROM competences_extraites
WHERE offre_id IS NULL OR offre_id IN (SELECT id FROM offres)
