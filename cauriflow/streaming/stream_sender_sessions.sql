WITH lignes AS (
  SELECT *, date_heure - lag(date_heure) OVER (PARTITION BY id_expediteur ORDER BY date_heure)
              AS pause
  FROM datees
  WHERE id_expediteur IS NOT NULL AND recu_le BETWEEN date_heure AND date_heure + INTERVAL 48 HOUR
), numerotees AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY id_expediteur ORDER BY date_heure) AS visite
  FROM lignes)
SELECT id_expediteur, min(date_heure) AS debut, max(date_heure) AS fin,
       count(*) AS nb_lignes, count(*) FILTER (statut = 'Échec') AS nb_echecs,
       coalesce(sum(montant_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS volume_fcfa
FROM numerotees GROUP BY id_expediteur, visite
