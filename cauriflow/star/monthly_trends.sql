SELECT mois, nom_mois, count(id_transaction) AS nb_transactions,
       sum(montant_fcfa)::BIGINT AS volume_fcfa,
       round(sum(montant_fcfa) / count(montant_fcfa))::BIGINT AS montant_moyen,
       count(*) FILTER (statut = 'Échec') AS nb_echecs
FROM etoile WHERE jour IS NOT NULL
GROUP BY ALL ORDER BY ALL
