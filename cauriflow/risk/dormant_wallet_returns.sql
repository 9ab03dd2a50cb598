WITH jours AS (
  SELECT id_expediteur, date_heure::DATE AS jour, sum(montant_fcfa)::BIGINT AS volume_fcfa
  FROM reparees WHERE statut = 'Succès' GROUP BY ALL)
SELECT j.*, (j.jour - max(a.jour))::INT AS jours_depuis_dernier,
       max(a.volume_fcfa) AS record_anterieur_fcfa,
       j.volume_fcfa > 3 * record_anterieur_fcfa AS inhabituel
FROM jours j JOIN jours a ON a.id_expediteur = j.id_expediteur AND a.jour < j.jour
GROUP BY j.id_expediteur, j.jour, j.volume_fcfa HAVING jours_depuis_dernier >= 60
