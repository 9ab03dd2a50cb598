SELECT nom_operateur, count(id_transaction) AS nb_transactions,
       sum(montant_fcfa)::BIGINT AS volume_total_fcfa,
       round(10000 * volume_total_fcfa::DOUBLE / nullif(sum(volume_total_fcfa) OVER (), 0)) / 100
         AS part_marche_pct,
       round(sum(montant_fcfa) / count(montant_fcfa))::BIGINT AS montant_moyen
FROM etoile WHERE statut = 'Succès' AND nom_operateur IS NOT NULL
GROUP BY nom_operateur
ORDER BY volume_total_fcfa DESC NULLS FIRST, nom_operateur
