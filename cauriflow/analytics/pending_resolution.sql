WITH attentes AS (
  SELECT id_transaction, operateur, min(date_heure) AS depuis
  FROM datees WHERE statut = 'En attente' AND id_transaction IS NOT NULL GROUP BY ALL
), issues AS (
  SELECT operateur, statut, date_sub('second', depuis, emis_le) AS delai
  FROM attentes p LEFT JOIN avis_statut a
    ON a.id_transaction = p.id_transaction AND statut IN ('Succès', 'Échec') AND emis_le >= depuis
  QUALIFY row_number() OVER (
    PARTITION BY p.id_transaction, operateur ORDER BY emis_le, id_avis) = 1)
SELECT operateur, count(*) AS nb_en_attente, count(*) FILTER (statut = 'Succès') AS nb_succes,
       count(*) FILTER (statut = 'Échec') AS nb_echecs,
       count(*) FILTER (statut IS NULL) AS nb_sans_issue,
       avg(delai) AS delai_moyen_s, max(delai) AS delai_max_s
FROM issues GROUP BY operateur
