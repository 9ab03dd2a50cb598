SELECT operateur, tranche_min, count(*) AS nb_lignes, sum(montant_fcfa)::BIGINT AS volume_fcfa,
       sum(frais)::BIGINT AS frais_total_fcfa, volume_fcfa - frais_total_fcfa AS montant_net_fcfa,
       round(10000 * frais_total_fcfa::DOUBLE / volume_fcfa) / 100 AS taux_effectif_pct,
       count(*) - count(frais_fcfa) AS nb_frais_absents,
       count(*) FILTER (frais > montant_fcfa) AS nb_net_negatif
FROM (
  SELECT *, trunc(coalesce(frais_fcfa, 0))::BIGINT AS frais,
         list_max([b FOR b IN [1, 1000, 10000, 100000, 1000000] IF b <= montant_fcfa])::BIGINT
           AS tranche_min
  FROM brutes WHERE montant_fcfa > 0 AND statut = 'Succès')
GROUP BY operateur, tranche_min
