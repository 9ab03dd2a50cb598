WITH paires AS (
  SELECT id_expediteur, id_beneficiaire, list_sort(list(DISTINCT date_heure::DATE)) AS jours,
         sum(montant_fcfa)::BIGINT AS volume_fcfa
  FROM datees WHERE statut = 'Succès' AND id_expediteur <> id_beneficiaire GROUP BY ALL
), espacees AS (
  SELECT *, [jours[i + 1] - jours[i] FOR i IN range(1, len(jours))] AS ecarts
  FROM paires WHERE len(jours) >= 4)
SELECT id_expediteur, id_beneficiaire, len(jours) AS nb_jours, volume_fcfa,
       round(list_sum(ecarts) / len(ecarts))::INT AS periode_jours, jours[-1] AS dernier_jour,
       dernier_jour + periode_jours AS prochain_jour
FROM espacees
WHERE list_min(ecarts) >= 5 AND 100 * list_max(ecarts) <= 135 * list_min(ecarts)
