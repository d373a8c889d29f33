-- The five stored offers with the smallest ids.
SELECT * FROM offres ORDER BY id LIMIT 5
