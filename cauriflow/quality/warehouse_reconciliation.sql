WITH source AS (
  SELECT * FROM propres WHERE id_transaction IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY recu_le DESC, statut DESC, montant_fcfa DESC, date_heure DESC) = 1
), entrepot AS (
  SELECT id_transaction, count(*) AS n, sum(montant_fcfa) AS montant,
         any_value(nullif(statut, '')) AS etat, min(jour) AS jour
  FROM etoile WHERE id_transaction <> '' GROUP BY id_transaction)
SELECT strftime(coalesce(date_heure::DATE, jour), '%Y-%m') AS annee_mois,
       CASE WHEN n IS NULL THEN 'absent_entrepot'
            WHEN recu_le IS NULL THEN 'absent_source'
            WHEN n > 1 THEN 'doublon'
            WHEN montant IS DISTINCT FROM montant_fcfa THEN 'montant'
            WHEN etat IS DISTINCT FROM statut THEN 'statut'
            ELSE 'conforme' END AS classe,
       count(*) AS nb_ids,
       sum(coalesce(montant_fcfa, 0) - coalesce(montant, 0))::BIGINT AS ecart_fcfa
FROM source FULL JOIN entrepot USING (id_transaction) GROUP BY ALL
