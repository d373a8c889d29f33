-- The whole stored offer table.
SELECT * FROM offres
