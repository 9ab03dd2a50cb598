WITH paiements AS (
  SELECT * FROM datees
  WHERE statut = 'Succès' AND id_transaction IS NOT NULL AND id_expediteur IS NOT NULL
    AND id_beneficiaire IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY recu_le, date_heure, montant_fcfa, id_expediteur, id_beneficiaire) = 1)
SELECT id_transaction, id_expediteur, id_beneficiaire, montant_fcfa, date_heure,
       lag(id_transaction) OVER pareils AS id_precedent,
       date_sub('second', lag(date_heure) OVER pareils, date_heure) AS ecart_s
FROM paiements
WINDOW pareils AS (
  PARTITION BY id_expediteur, id_beneficiaire, montant_fcfa ORDER BY date_heure, id_transaction)
QUALIFY ecart_s <= 60
