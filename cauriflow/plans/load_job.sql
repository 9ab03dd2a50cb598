SELECT operateur, count(*) AS nb_lignes, sum(montant_fcfa)::BIGINT AS volume_fcfa,
       sum(frais_fcfa)::BIGINT AS frais_total_fcfa,
       min(date_heure) AS premiere_date, max(date_heure) AS derniere_date,
       coalesce(sum(length(motif)), 0)::BIGINT AS nb_caracteres_motif
FROM propres GROUP BY operateur
