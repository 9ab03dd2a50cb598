WITH flux AS (
  SELECT zone_expediteur, zone_beneficiaire, count(*) AS nb_lignes,
         sum(montant_fcfa)::BIGINT AS volume_fcfa
  FROM propres
  WHERE statut = 'Succès' AND zone_expediteur <> zone_beneficiaire
    AND 'Inconnu' NOT IN (zone_expediteur, zone_beneficiaire)
  GROUP BY ALL)
SELECT a.*,
       round(10000 * a.volume_fcfa::DOUBLE
             / sum(a.volume_fcfa) OVER (PARTITION BY a.zone_expediteur)) / 100 AS part_sortante_pct,
       rank() OVER (PARTITION BY a.zone_expediteur ORDER BY a.volume_fcfa DESC) AS rang,
       coalesce(r.volume_fcfa, 0) AS volume_retour_fcfa
FROM flux a LEFT JOIN flux r
  ON r.zone_expediteur = a.zone_beneficiaire AND r.zone_beneficiaire = a.zone_expediteur
