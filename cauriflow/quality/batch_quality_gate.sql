SELECT recu_le::DATE AS jour_lot, count(*) AS nb_lignes_brutes,
       count(*) FILTER (montant_fcfa > 0) AS nb_lignes_propres,
       count(*) FILTER (montant_fcfa IS NULL) AS nb_montant_absent,
       count(*) FILTER (montant_fcfa = 0) AS nb_montant_zero,
       count(*) FILTER (montant_fcfa < 0) AS nb_montant_negatif,
       round(10000 * (nb_lignes_brutes - nb_lignes_propres) / nb_lignes_brutes) / 100
         AS taux_anomalies_pct,
       (nb_lignes_brutes - nb_lignes_propres) * 50 <= nb_lignes_brutes AS publie
FROM brutes GROUP BY jour_lot
