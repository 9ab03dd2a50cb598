WITH nouvelles AS (
  SELECT * FROM propres WHERE id_transaction IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY recu_le DESC, statut DESC, montant_fcfa DESC, date_heure DESC, operateur DESC,
             zone_expediteur DESC) = 1)
SELECT id_transaction, montant_fcfa, statut, nom_operateur, jour, nom_zone
FROM etoile ANTI JOIN nouvelles USING (id_transaction)
UNION ALL
SELECT id_transaction, montant_fcfa, statut, operateur, date_heure::DATE, zone_expediteur
FROM nouvelles
