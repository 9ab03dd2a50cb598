SELECT 'operator_market_share' AS rapport, count(DISTINCT nom_operateur) AS nb_lignes,
       count(id_transaction) AS nb_transactions
FROM etoile WHERE statut = 'Succès' AND nom_operateur IS NOT NULL
UNION ALL
SELECT 'monthly_trends', count(DISTINCT (mois, nom_mois)), count(id_transaction)
FROM etoile WHERE jour IS NOT NULL
UNION ALL
SELECT 'operator_failure_rates', count(DISTINCT nom_operateur), count(id_transaction)
FROM etoile WHERE nom_operateur IS NOT NULL
UNION ALL
SELECT 'top_sender_zones', count(*), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(id_transaction) AS n FROM etoile WHERE statut = 'Succès' AND nom_zone IS NOT NULL
      GROUP BY nom_zone, region
      ORDER BY sum(montant_fcfa) DESC NULLS FIRST, nom_zone, region LIMIT 10)
UNION ALL
SELECT 'monthly_operator_ranking', count(DISTINCT (mois, nom_mois, nom_operateur)),
       count(id_transaction)
FROM etoile WHERE statut = 'Succès' AND jour IS NOT NULL AND nom_operateur IS NOT NULL
