WITH graphies AS (
  SELECT colonne, libelle, count(*) AS nb_lignes, sum(montant_fcfa)::BIGINT AS volume_fcfa
  FROM propres UNPIVOT (libelle FOR colonne IN (operateur, statut, type_transaction))
  GROUP BY ALL)
SELECT *, first(libelle) OVER (
    PARTITION BY colonne, strip_accents(lower(trim(libelle, ' ')))
    ORDER BY nb_lignes DESC, libelle) AS libelle_usuel
FROM graphies QUALIFY libelle <> libelle_usuel
