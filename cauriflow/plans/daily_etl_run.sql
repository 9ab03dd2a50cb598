SELECT (SELECT count(raison) FROM csv_lignes) AS nb_lignes_rejetees,
       count(*) AS nb_lignes_brutes,
       count(*) FILTER (montant_fcfa > 0) AS nb_lignes_propres,
       nb_lignes_brutes - nb_lignes_propres AS nb_anomalies,
       nb_lignes_propres AS nb_lignes_chargees,
       coalesce(sum(montant_fcfa) FILTER (reussi), 0)::BIGINT AS volume_total_fcfa,
       printf('%.1f', count(*) FILTER (reussi) / nullif(nb_lignes_propres, 0) * 100)::DOUBLE
         AS taux_succes_pct,
       volume_total_fcfa // nullif(count(*) FILTER (reussi), 0) AS montant_moyen_fcfa
FROM (SELECT *, montant_fcfa > 0 AND statut = 'Succès' AS reussi FROM csv_brutes)
