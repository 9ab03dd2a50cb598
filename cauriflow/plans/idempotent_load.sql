SELECT recu_le::DATE AS jour_lot, count(*) AS nb_lignes, sum(montant_fcfa)::BIGINT AS volume_fcfa,
       sum(frais_fcfa)::BIGINT AS frais_total_fcfa
FROM propres GROUP BY jour_lot
