WITH nouvelles AS (
  SELECT * FROM propres WHERE id_transaction IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY recu_le DESC, statut DESC, montant_fcfa DESC, date_heure DESC, operateur DESC,
             zone_expediteur DESC) = 1
), faits AS (
  SELECT id_transaction, montant_fcfa, statut, nom_operateur, annee_mois
  FROM etoile ANTI JOIN nouvelles USING (id_transaction)
  UNION ALL
  SELECT id_transaction, montant_fcfa, statut, operateur, strftime(date_heure, '%Y-%m')
  FROM nouvelles
), decisifs AS (
  SELECT id_transaction, arg_max(statut, (emis_le, id_avis)) AS verdict
  FROM avis_statut WHERE id_transaction <> '' AND statut <> '' GROUP BY id_transaction)
SELECT annee_mois, nom_operateur, coalesce(verdict, statut) AS statut, count(*) AS nb_lignes,
       count(DISTINCT id_transaction) AS nb_ids, coalesce(sum(montant_fcfa), 0)::BIGINT AS volume_fcfa
FROM faits LEFT JOIN decisifs USING (id_transaction) GROUP BY ALL
