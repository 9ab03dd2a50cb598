WITH courantes AS (
  SELECT * FROM datees WHERE id_transaction IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY recu_le DESC, statut DESC, montant_fcfa DESC, date_heure DESC, operateur DESC) = 1)
SELECT annee_mois, operateur, count(*) AS nb_transactions,
       count(*) FILTER (statut = 'Échec') AS nb_echecs,
       coalesce(sum(montant_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS volume_fcfa
FROM courantes GROUP BY annee_mois, operateur
