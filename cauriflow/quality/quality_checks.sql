SELECT *, nb_violations = 0 AS reussi
FROM (
  SELECT count(*) - count(DISTINCT id_transaction) AS id_unique,
         count(*) FILTER (coalesce(montant_fcfa, 0) <= 0) AS montant_positif,
         count(*) FILTER (frais_fcfa IS NULL OR zone_beneficiaire IS NULL OR id_agent IS NULL)
           AS champs_remplis,
         count(*) FILTER (coalesce(statut, '') NOT IN ('Succès', 'Échec', 'En attente'))
           AS statut_connu,
         count(*) - count(date_heure) AS date_presente
  FROM propres)
UNPIVOT (nb_violations FOR controle IN (COLUMNS(*)))
