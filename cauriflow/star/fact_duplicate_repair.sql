SELECT *, count(*) AS nb_copies
FROM faits_transactions WHERE id_transaction IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 1 FROM faits_transactions WHERE id_transaction IS NULL
