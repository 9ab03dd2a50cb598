SELECT date_heure::DATE AS jour, count(*) FILTER (a_temps) AS nb_a_temps,
       count(*) FILTER (NOT a_temps) AS nb_tardives,
       coalesce(sum(montant_fcfa) FILTER (a_temps AND statut = 'Succès'), 0)::BIGINT
         AS volume_initial_fcfa,
       coalesce(sum(montant_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS volume_final_fcfa,
       round(10000 * (volume_final_fcfa - volume_initial_fcfa)::DOUBLE
             / nullif(volume_initial_fcfa, 0)) / 100 AS revision_pct,
       max(recu_le) AS complet_le
FROM (SELECT *, recu_le < date_heure::DATE + INTERVAL 30 HOUR AS a_temps FROM datees)
GROUP BY jour
