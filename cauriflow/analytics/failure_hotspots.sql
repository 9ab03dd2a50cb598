WITH lignes AS (SELECT *, hour(date_heure)::INT AS heure FROM datees
), motifs AS (
  SELECT operateur, type_transaction, zone_expediteur, heure, count(*) AS nb_lignes,
         count(*) FILTER (statut = 'Échec') AS nb_echecs,
         4 - bit_count(grouping(operateur, type_transaction, zone_expediteur, heure)) AS fixes,
         max(nb_lignes) OVER () AS toutes, max(nb_echecs) OVER () AS tous
  FROM lignes GROUP BY CUBE (operateur, type_transaction, zone_expediteur, heure))
SELECT * EXCLUDE (fixes, toutes, tous), (nb_echecs / nb_lignes) / (tous / toutes) AS facteur
FROM motifs
WHERE fixes BETWEEN 1 AND 3
  AND fixes = list_count([operateur, type_transaction, zone_expediteur, heure::VARCHAR])
  AND nb_lignes >= 30 AND nb_echecs > 0 AND nb_echecs * toutes >= 2 * tous * nb_lignes
