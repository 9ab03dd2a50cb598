WITH reseaux AS (
  SELECT instant::DATE AS jour, montant_fcfa,
         nullif(if(e.porte_le <= instant, e.nouvel_operateur, e.operateur), '') AS de,
         nullif(if(b.porte_le <= instant, b.nouvel_operateur, b.operateur), '') AS vers
  FROM comptabilises
  JOIN portefeuilles e ON e.id_portefeuille = id_expediteur
  JOIN portefeuilles b ON b.id_portefeuille = id_beneficiaire
  WHERE type_transaction = 'Transfert')
SELECT jour, least(de, vers) AS operateur_a, greatest(de, vers) AS operateur_b,
       count(*) AS nb_transferts,
       sum(if(de < vers, montant_fcfa, 0))::BIGINT AS a_vers_b_fcfa,
       sum(if(de > vers, montant_fcfa, 0))::BIGINT AS b_vers_a_fcfa,
       a_vers_b_fcfa - b_vers_a_fcfa AS net_fcfa
FROM reseaux WHERE de <> vers GROUP BY jour, operateur_a, operateur_b
