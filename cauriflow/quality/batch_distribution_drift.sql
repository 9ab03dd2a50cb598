WITH comptes AS (
  SELECT recu_le::DATE AS jour, attribut, coalesce(valeur, '(absent)') AS valeur, count(*) AS n
  FROM (SELECT *, CASE WHEN montant_fcfa > 0 THEN length(montant_fcfa::VARCHAR)::VARCHAR
                       WHEN montant_fcfa <= 0 THEN '0' END AS chiffres_montant FROM brutes)
  UNPIVOT INCLUDE NULLS (
    valeur FOR attribut IN (operateur, statut, type_transaction, chiffres_montant))
  GROUP BY ALL
), cellules AS (
  SELECT lot.jour AS jour_lot, attribut, valeur,
         coalesce(sum(n) FILTER (c.jour = lot.jour), 0)::DOUBLE AS du_jour,
         coalesce(sum(n) FILTER (c.jour < lot.jour), 0)::DOUBLE AS d_avant
  FROM (SELECT DISTINCT jour FROM comptes) lot
  JOIN comptes c ON c.jour BETWEEN lot.jour - 28 AND lot.jour
  GROUP BY ALL
), parts AS (
  SELECT *, (du_jour + 0.5) / sum(du_jour + 0.5) OVER lot AS p,
         (d_avant + 0.5) / sum(d_avant + 0.5) OVER lot AS q
  FROM cellules WINDOW lot AS (PARTITION BY jour_lot, attribut))
SELECT jour_lot, attribut, sum(du_jour)::BIGINT AS nb_lignes,
       sum(d_avant)::BIGINT AS nb_lignes_anterieures, round(sum((p - q) * ln(p / q)), 6) AS indice,
       arg_max(valeur, (round((p - q) * ln(p / q), 9), valeur)) AS valeur_principale,
       indice > 0.1 + 3 * (count(*) - 1) * (1 / nb_lignes + 1 / nb_lignes_anterieures) AS derive
FROM parts GROUP BY jour_lot, attribut HAVING nb_lignes_anterieures > 0
