WITH fenetres AS (
  SELECT operateur, statut,
         time_bucket(INTERVAL 15 MINUTE, date_heure) - to_minutes(unnest([0, 15, 30, 45])) AS debut
  FROM datees
  WHERE operateur IS NOT NULL AND recu_le BETWEEN date_heure AND date_heure + INTERVAL 48 HOUR)
SELECT operateur, debut, debut + INTERVAL 1 HOUR AS fin, count(*) AS nb_lignes,
       count(*) FILTER (statut = 'Échec') AS nb_echecs,
       round(10000 * nb_echecs / nb_lignes) / 100 AS taux_echec_pct
FROM fenetres GROUP BY operateur, debut HAVING nb_echecs >= 3 AND 10 * nb_echecs >= 3 * nb_lignes
