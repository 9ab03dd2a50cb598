SELECT DISTINCT id_transaction, date_heure, montant_fcfa, statut
FROM propres WHERE id_transaction IS NOT NULL
UNION ALL
SELECT id_transaction, date_heure, montant_fcfa, statut FROM propres WHERE id_transaction IS NULL
