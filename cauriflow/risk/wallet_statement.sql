WITH ecritures AS (
  SELECT id_expediteur AS id_portefeuille, id_transaction, date_heure, 'debit' AS sens,
         -montant_fcfa AS mouvement_fcfa
  FROM datees WHERE statut = 'Succès'
  UNION ALL
  SELECT id_beneficiaire, id_transaction, date_heure, 'credit', montant_fcfa - frais_fcfa
  FROM datees WHERE statut = 'Succès')
SELECT *, (sum(mouvement_fcfa) OVER (PARTITION BY id_portefeuille ORDER BY date_heure))::BIGINT
            AS solde_fcfa
FROM ecritures WHERE id_portefeuille IS NOT NULL
