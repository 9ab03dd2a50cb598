SELECT nom_operateur, count(id_transaction) AS total_transactions,
       count(*) FILTER (statut = 'Succès') AS nb_succes,
       count(*) FILTER (statut = 'Échec') AS nb_echecs,
       count(*) FILTER (statut = 'En attente') AS nb_en_attente,
       round(10000 * nb_echecs::DOUBLE / nullif(total_transactions, 0)) / 100 AS taux_echec_pct
FROM etoile WHERE nom_operateur IS NOT NULL
GROUP BY nom_operateur
ORDER BY taux_echec_pct DESC NULLS FIRST, nom_operateur
