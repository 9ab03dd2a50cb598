SELECT annee_mois, type_transaction, count(*) AS nb_lignes,
       round(10000 * count(*) FILTER (statut = 'Échec') / nb_lignes) / 100 AS taux_echec_pct,
       coalesce(sum(montant_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS volume_fcfa,
       round(10000 * volume_fcfa::DOUBLE / nullif(sum(volume_fcfa) OVER mois, 0)) / 100
         AS part_volume_pct,
       coalesce(sum(frais_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS frais_total_fcfa,
       round(10000 * frais_total_fcfa::DOUBLE / nullif(sum(frais_total_fcfa) OVER mois, 0)) / 100
         AS part_frais_pct
FROM datees GROUP BY annee_mois, type_transaction WINDOW mois AS (PARTITION BY annee_mois)
