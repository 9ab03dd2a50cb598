WITH volumes AS (
  SELECT 'operateur_leader' AS indicateur, nom_operateur AS libelle, NULL AS region,
         coalesce(sum(montant_fcfa), 0) AS score
  FROM etoile WHERE statut = 'Succès' AND nom_operateur IS NOT NULL GROUP BY nom_operateur
  UNION ALL
  SELECT 'zone_active', nom_zone, region, coalesce(sum(montant_fcfa), 0)
  FROM etoile WHERE statut = 'Succès' AND nom_zone IS NOT NULL GROUP BY nom_zone, region
), candidats AS (
  SELECT indicateur, libelle, score,
         round(10000 * score::DOUBLE / nullif(sum(score) OVER (PARTITION BY indicateur), 0)) / 100
           AS valeur
  FROM volumes
  UNION ALL
  SELECT 'meilleur_taux_succes', nom_operateur,
         round(10000 * count(*) FILTER (statut = 'Succès') / nullif(count(id_transaction), 0)) / 100
           AS taux, taux
  FROM etoile WHERE nom_operateur IS NOT NULL GROUP BY nom_operateur
), gagnants AS (
  SELECT * FROM candidats WHERE valeur IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicateur ORDER BY score DESC, libelle) = 1)
SELECT indicateur, libelle, valeur
FROM (VALUES ('operateur_leader'), ('zone_active'), ('meilleur_taux_succes')) noms(indicateur)
LEFT JOIN gagnants USING (indicateur)
UNION ALL
SELECT 'volume_total', NULL, coalesce(sum(montant_fcfa), 0)::DOUBLE
FROM faits_transactions WHERE statut = 'Succès'
