SELECT isodow(date_heure) >= 6 AS est_weekend, hour(date_heure)::INT AS heure,
       count(*) AS nb_lignes,
       round(10000 * nb_lignes / sum(nb_lignes) OVER (PARTITION BY est_weekend)) / 100
         AS part_lignes_pct,
       coalesce(sum(montant_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS volume_fcfa,
       round(10000 * count(*) FILTER (statut = 'Échec') / nb_lignes) / 100 AS taux_echec_pct
FROM datees GROUP BY est_weekend, heure
