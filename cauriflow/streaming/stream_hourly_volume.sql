SELECT date_trunc('hour', date_heure) AS debut, zone_expediteur,
       count(*) AS nb_lignes, count(*) FILTER (statut = 'Échec') AS nb_echecs,
       coalesce(sum(montant_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS volume_fcfa
FROM datees WHERE recu_le BETWEEN date_heure AND date_heure + INTERVAL 48 HOUR GROUP BY ALL
