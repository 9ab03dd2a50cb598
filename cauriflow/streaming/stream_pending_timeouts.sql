SELECT id_transaction, operateur, montant_fcfa, recu_le, recu_le + INTERVAL 24 HOUR AS echeance
FROM propres p
WHERE statut = 'En attente' AND id_transaction IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM avis_statut a
  WHERE a.id_transaction = p.id_transaction AND a.statut IN ('Succès', 'Échec', 'Annulé')
    AND a.recu_le BETWEEN p.recu_le - INTERVAL 24 HOUR AND p.recu_le + INTERVAL 24 HOUR)
