WITH mouvements AS (
  SELECT id_portefeuille, instant::DATE AS jour, sum(variation) AS variation FROM (
    SELECT id_expediteur AS id_portefeuille, instant, -montant_fcfa AS variation FROM comptabilises
    UNION ALL
    SELECT id_beneficiaire, instant, montant_fcfa - frais FROM comptabilises)
  GROUP BY ALL
), soldes AS (
  SELECT jour, nullif(if(porte_le::DATE <= jour, nouvel_operateur, operateur), '') AS reseau,
         nullif(type_portefeuille, '') AS genre,
         coalesce(solde_ouverture_fcfa, 0)
           + sum(coalesce(variation, 0)) OVER (PARTITION BY id_portefeuille ORDER BY jour) AS solde
  FROM (SELECT *, DATE '2024-01-01' + unnest(range(182))::INT AS jour FROM portefeuilles)
  LEFT JOIN mouvements USING (id_portefeuille, jour))
SELECT jour, reseau AS operateur, genre AS type_portefeuille, count(*) AS nb_portefeuilles,
       sum(greatest(solde, 0))::BIGINT AS encours_fcfa,
       count(*) FILTER (solde < 0) AS nb_decouverts, sum(least(solde, 0))::BIGINT AS decouvert_fcfa
FROM soldes GROUP BY jour, reseau, genre
