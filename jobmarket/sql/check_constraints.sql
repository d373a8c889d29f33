-- Key and not-null violations of the stored offers and skill tables.
SELECT 'offres' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM offres
UNION ALL
SELECT 'offres', 'duplicate_key', count(*) FROM (SELECT id FROM offres WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'competences_referentiel', 'null_key', count(*) FILTER (WHERE code_competence IS NULL) FROM competences_referentiel
UNION ALL
SELECT 'competences_referentiel', 'duplicate_key', count(*) FROM (
    SELECT code_competence FROM competences_referentiel WHERE code_competence IS NOT NULL
    GROUP BY code_competence HAVING count(*) > 1)
UNION ALL
SELECT 'competences_referentiel', 'null_libelle', count(*) FILTER (WHERE libelle IS NULL) FROM competences_referentiel
UNION ALL
SELECT 'competences_extraites', 'null_key', count(*) FILTER (WHERE offre_id IS NULL OR code_competence IS NULL)
FROM competences_extraites
UNION ALL
SELECT 'competences_extraites', 'duplicate_key', count(*) FROM (
    SELECT offre_id, code_competence FROM competences_extraites
    WHERE offre_id IS NOT NULL AND code_competence IS NOT NULL
    GROUP BY offre_id, code_competence HAVING count(*) > 1)
