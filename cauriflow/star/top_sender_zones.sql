SELECT nom_zone, region, count(id_transaction) AS nb_transactions,
       sum(montant_fcfa)::BIGINT AS volume_fcfa,
       round(10000 * volume_fcfa::DOUBLE / nullif(sum(volume_fcfa) OVER (), 0)) / 100
         AS part_volume_pct,
       round(sum(montant_fcfa) / count(montant_fcfa))::BIGINT AS montant_moyen
FROM etoile WHERE statut = 'Succès' AND nom_zone IS NOT NULL
GROUP BY nom_zone, region
ORDER BY volume_fcfa DESC NULLS FIRST, nom_zone, region NULLS LAST
LIMIT 10
