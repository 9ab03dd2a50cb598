WITH lignes AS (
  SELECT *, date_trunc('hour', date_heure) AS h FROM datees WHERE operateur IS NOT NULL
), mauvaises AS (
  SELECT operateur, h FROM lignes GROUP BY ALL
  HAVING count(*) FILTER (statut = 'Échec') >= greatest(2, count(*) / 2)
), debuts AS (
  SELECT operateur, h AS debut FROM mauvaises
  EXCEPT SELECT operateur, h + INTERVAL 1 HOUR FROM mauvaises)
SELECT l.operateur, debut, max(h) + INTERVAL 1 HOUR AS fin, count(*) AS nb_lignes,
       count(*) FILTER (statut = 'Échec') AS nb_echecs,
       (sum(montant_fcfa) FILTER (statut = 'Échec'))::BIGINT AS volume_echoue_fcfa,
       count(DISTINCT id_expediteur) FILTER (statut = 'Échec') AS nb_expediteurs
FROM (SELECT * FROM lignes JOIN mauvaises USING (operateur, h)) l
ASOF JOIN debuts d ON l.operateur = d.operateur AND h >= debut
GROUP BY l.operateur, debut
