SELECT id_expediteur, sum(montant_fcfa)::BIGINT AS volume_fcfa,
       rank() OVER (ORDER BY volume_fcfa DESC) AS rang,
       sum(volume_fcfa) OVER (ORDER BY volume_fcfa DESC) / sum(volume_fcfa) OVER () AS part_cumulee
FROM propres WHERE statut = 'Succès' AND id_expediteur IS NOT NULL GROUP BY id_expediteur
