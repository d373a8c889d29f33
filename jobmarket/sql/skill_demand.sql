-- Per dictionary skill: distinct stored offers it was found in, and matching rows.
WITH found AS (
    SELECT * FROM competences_extraites WHERE offre_id IN (SELECT id FROM offres)
), per_skill AS (
    SELECT code_competence, count(DISTINCT offre_id) AS n_offers, count(*) AS n_rows
    FROM found GROUP BY code_competence
)
SELECT r.code_competence, r.libelle, r.categorie,
       coalesce(p.n_offers, 0) AS n_offers, coalesce(p.n_rows, 0) AS n_rows
FROM competences_referentiel r LEFT JOIN per_skill p ON r.code_competence = p.code_competence
