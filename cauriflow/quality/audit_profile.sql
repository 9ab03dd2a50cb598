WITH cellules AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions_brutes)
  UNPIVOT INCLUDE NULLS (valeur FOR colonne IN (COLUMNS(*)))
), colonnes AS (
  SELECT column_name AS colonne, column_type AS genre FROM (DESCRIBE transactions_brutes)
), typees AS (
  SELECT colonne, genre, valeur, cellules.colonne IS NOT NULL AS presente,
         CASE WHEN genre IN ('BIGINT', 'DOUBLE') AND NOT isnan(try_cast(valeur AS DOUBLE))
              THEN try_cast(valeur AS DOUBLE) END AS nombre,
         CASE WHEN genre NOT IN ('BIGINT', 'DOUBLE') THEN nullif(valeur, '') END AS texte,
         CASE WHEN genre = 'TIMESTAMP' THEN texte[:19] ELSE texte END AS affiche
  FROM colonnes LEFT JOIN cellules USING (colonne))
SELECT colonne, count(*) FILTER (presente) AS nb_lignes,
       count(*) FILTER (presente AND (valeur IS NULL OR genre = 'DOUBLE' AND nombre IS NULL))
         AS nb_nuls,
       count(*) FILTER (valeur = '') AS nb_vides,
       CASE WHEN genre = 'DOUBLE' THEN count(DISTINCT nombre)
            ELSE count(DISTINCT nullif(valeur, '')) END AS nb_distincts,
       min(nombre) AS min_nombre, max(nombre) AS max_nombre,
       min(affiche) AS min_texte, max(affiche) AS max_texte
FROM typees GROUP BY colonne, genre
