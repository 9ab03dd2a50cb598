WITH paiements AS (
  SELECT id_expediteur, id_beneficiaire, date_heure::DATE AS jour, id_transaction,
         max(montant_fcfa) AS montant
  FROM datees
  WHERE statut = 'Succès' AND id_transaction IS NOT NULL AND id_expediteur <> id_beneficiaire
    AND montant_fcfa < 200000
  GROUP BY ALL)
SELECT id_expediteur, id_beneficiaire, jour, count(*) AS nb_paiements,
       sum(montant)::BIGINT AS volume_fcfa, max(montant) AS montant_max
FROM paiements GROUP BY ALL HAVING sum(montant) >= 200000
