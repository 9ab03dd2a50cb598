SELECT origine, operateur, count(*) AS nb_lignes, sum(montant_fcfa)::BIGINT AS volume_fcfa,
       sum(frais_fcfa)::BIGINT AS frais_total_fcfa, count(DISTINCT id_expediteur) AS nb_expediteurs,
       20 AS nb_colonnes
FROM (
  SELECT 'transactions_brutes' AS origine, operateur, montant_fcfa, frais_fcfa, id_expediteur
  FROM propres
  UNION ALL
  SELECT 'lignes_csv', valeurs[list_position(noms, 'operateur')],
         try_cast(split_part(montant, '.', 1) AS BIGINT),
         trunc(coalesce(try_cast(frais AS DOUBLE), 0))::BIGINT,
         try_cast(valeurs[list_position(noms, 'id_expediteur')] AS BIGINT)
  FROM csv_lignes WHERE raison IS NULL)
WHERE montant_fcfa > 0 GROUP BY origine, operateur
