-- The standard reports in Spark SQL, over the star tables under their own names.
-- A "name:" comment gives a statement the name under which its result is published.
-- Each statement totals the facts by key first, so that only totals meet the dimensions.
-- Quotients are taken in decimals, where round() sends halves away from zero.

-- name: operator_market_share
WITH per_key AS (
  SELECT id_operateur, count(id_transaction) AS ids, count(montant_fcfa) AS amounts,
         sum(montant_fcfa) AS francs
  FROM faits_transactions WHERE statut = 'Succès' GROUP BY ALL
), per_name AS (
  SELECT nom_operateur, sum(ids) AS ids, sum(amounts) AS amounts, sum(francs) AS francs
  FROM per_key JOIN dim_operateur USING (id_operateur) GROUP BY ALL
)
SELECT nom_operateur, ids AS nb_transactions, francs AS volume_total_fcfa,
       double(100 * round(try_divide(francs::decimal(19), sum(francs) OVER ()), 4))
         AS part_marche_pct,
       bigint(round(try_divide(francs::decimal(19), amounts))) AS montant_moyen
FROM per_name
ORDER BY francs DESC NULLS FIRST, nom_operateur;

-- name: monthly_trends
WITH per_key AS (
  SELECT id_date, count(id_transaction) AS ids, count(montant_fcfa) AS amounts,
         sum(montant_fcfa) AS francs, count_if(statut = 'Échec') AS failures
  FROM faits_transactions GROUP BY ALL
)
SELECT mois, nom_mois, sum(ids) AS nb_transactions, sum(francs) AS volume_fcfa,
       bigint(round(try_divide(sum(francs)::decimal(19), sum(amounts)))) AS montant_moyen,
       sum(failures) AS nb_echecs
FROM per_key JOIN dim_date USING (id_date)
GROUP BY ALL
ORDER BY mois, nom_mois;

-- name: operator_failure_rates
WITH per_key AS (
  SELECT id_operateur, count(id_transaction) AS ids, count_if(statut = 'Succès') AS successes,
         count_if(statut = 'Échec') AS failures, count_if(statut = 'En attente') AS pending
  FROM faits_transactions GROUP BY ALL
)
SELECT nom_operateur, sum(ids) AS total_transactions, sum(successes) AS nb_succes,
       sum(failures) AS nb_echecs, sum(pending) AS nb_en_attente,
       double(100 * round(try_divide(sum(failures)::decimal(19), sum(ids)), 4)) AS taux_echec_pct
FROM per_key JOIN dim_operateur USING (id_operateur)
GROUP BY ALL
ORDER BY taux_echec_pct DESC NULLS FIRST, nom_operateur;

-- name: top_sender_zones
WITH per_key AS (
  SELECT id_zone_exp AS id_zone, count(id_transaction) AS ids, count(montant_fcfa) AS amounts,
         sum(montant_fcfa) AS francs
  FROM faits_transactions WHERE statut = 'Succès' GROUP BY ALL
), per_name AS (
  SELECT nom_zone, region, sum(ids) AS ids, sum(amounts) AS amounts, sum(francs) AS francs
  FROM per_key JOIN dim_zone USING (id_zone) GROUP BY ALL
)
SELECT nom_zone, region, ids AS nb_transactions, francs AS volume_fcfa,
       double(100 * round(try_divide(francs::decimal(19), sum(francs) OVER ()), 4))
         AS part_volume_pct,
       bigint(round(try_divide(francs::decimal(19), amounts))) AS montant_moyen
FROM per_name
ORDER BY francs DESC NULLS FIRST, nom_zone, region NULLS LAST
LIMIT 10;

-- name: monthly_operator_ranking
WITH per_key AS (
  SELECT id_date, id_operateur, count(id_transaction) AS ids, sum(montant_fcfa) AS francs
  FROM faits_transactions WHERE statut = 'Succès' GROUP BY ALL
), per_name AS (
  SELECT mois, nom_mois, nom_operateur, sum(ids) AS ids, sum(francs) AS francs
  FROM per_key JOIN dim_date USING (id_date) JOIN dim_operateur USING (id_operateur)
  GROUP BY ALL
)
SELECT nom_mois, nom_operateur, francs AS volume_fcfa, ids AS nb_transactions,
       bigint(rank() OVER (PARTITION BY mois ORDER BY francs DESC NULLS FIRST)) AS rang_mensuel
FROM per_name
ORDER BY mois, rang_mensuel, nom_operateur;
