WITH usages AS (
  SELECT * FROM faits_transactions
  UNPIVOT INCLUDE NULLS (valeur FOR cle IN (id_operateur, id_date, id_zone_exp))
), membres AS (
  SELECT 'id_operateur' AS cle, id_operateur AS valeur FROM dim_operateur
  UNION ALL SELECT 'id_date', id_date FROM dim_date
  UNION ALL SELECT 'id_zone_exp', id_zone FROM dim_zone
), valides AS (SELECT * FROM usages SEMI JOIN membres USING (cle, valeur)
), perdus AS (SELECT * FROM usages ANTI JOIN membres USING (cle, valeur)
), inutilises AS (SELECT * FROM membres ANTI JOIN usages USING (cle, valeur))
SELECT nom AS cle,
       (SELECT count(*) FROM valides WHERE cle = nom) AS nb_valides,
       (SELECT count(*) FROM perdus WHERE cle = nom AND valeur IS NULL) AS nb_nuls,
       (SELECT count(valeur) FROM perdus WHERE cle = nom) AS nb_orphelins,
       (SELECT count(DISTINCT valeur) FROM perdus WHERE cle = nom) AS nb_cles_orphelines,
       coalesce((SELECT sum(montant_fcfa) FROM perdus WHERE cle = nom), 0)::BIGINT
         AS volume_perdu_fcfa,
       (SELECT count(*) FROM inutilises WHERE cle = nom) AS nb_membres_inutilises
FROM (VALUES ('id_operateur'), ('id_date'), ('id_zone_exp')) cles(nom)
