-- The stored offer table under its staging name.
SELECT * FROM offres
