WITH mensuel AS (
  SELECT id_expediteur, date_trunc('month', date_heure) AS debut, sum(montant_fcfa) AS v,
         min(debut) OVER (PARTITION BY id_expediteur) AS premier
  FROM reparees WHERE statut = 'Succès' AND id_expediteur IS NOT NULL GROUP BY id_expediteur, debut
), calendrier AS (
  SELECT unnest(generate_series(min(debut), max(debut), INTERVAL 1 MONTH)) AS mois FROM mensuel)
SELECT strftime(mois, '%Y-%m') AS annee_mois,
       coalesce(sum(c.v), 0)::BIGINT AS volume_fcfa,
       coalesce(sum(c.v) FILTER (c.debut = c.premier), 0)::BIGINT AS nouveaux_fcfa,
       coalesce(sum(c.v) FILTER (c.debut > c.premier AND p.v IS NULL), 0)::BIGINT AS retours_fcfa,
       coalesce(sum(c.v - p.v) FILTER (c.v > p.v), 0)::BIGINT AS hausses_fcfa,
       coalesce(sum(c.v - p.v) FILTER (c.v < p.v), 0)::BIGINT AS baisses_fcfa,
       coalesce(-sum(p.v) FILTER (c.v IS NULL), 0)::BIGINT AS departs_fcfa,
       (volume_fcfa - coalesce(sum(p.v), 0))::BIGINT AS variation_fcfa
FROM mensuel c FULL JOIN mensuel p
  ON p.id_expediteur = c.id_expediteur AND p.debut + INTERVAL 1 MONTH = c.debut
RIGHT JOIN calendrier ON mois = coalesce(c.debut, p.debut + INTERVAL 1 MONTH)
GROUP BY annee_mois
