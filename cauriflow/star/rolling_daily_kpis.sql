WITH grille AS (
  SELECT unnest((SELECT list(DISTINCT jour) FROM dim_date)) AS jour, nom_operateur
  FROM (SELECT DISTINCT nom_operateur FROM dim_operateur)
), recents AS (
  SELECT g.*, g.jour - e.jour AS age, id_transaction, statut,
         CASE WHEN statut = 'Succès' THEN montant_fcfa END AS encaisse
  FROM grille g
  LEFT JOIN etoile e ON e.nom_operateur = g.nom_operateur AND e.jour BETWEEN g.jour - 30 AND g.jour)
SELECT jour, nom_operateur,
       coalesce(sum(encaisse) FILTER (age = 0), 0)::BIGINT AS volume_fcfa,
       coalesce(sum(encaisse) FILTER (age < day(jour)), 0)::BIGINT AS volume_mois_fcfa,
       coalesce(sum(encaisse) FILTER (age < 7), 0)::BIGINT AS volume_7j_fcfa,
       round(10000 * count(*) FILTER (age < 7 AND statut = 'Échec')
             / nullif(count(id_transaction) FILTER (age < 7), 0)) / 100 AS taux_echec_7j_pct
FROM recents GROUP BY jour, nom_operateur
