WITH lignes AS (
  SELECT *, min(annee_mois) OVER expediteur AS cohorte,
         date_diff('month', min(date_heure) OVER expediteur, date_heure)::INT AS anciennete_mois
  FROM datees WHERE statut = 'Succès' AND id_expediteur IS NOT NULL
  WINDOW expediteur AS (PARTITION BY id_expediteur)
), tailles AS (
  SELECT cohorte, count(DISTINCT id_expediteur) AS taille_cohorte FROM lignes GROUP BY cohorte)
SELECT cohorte, anciennete_mois, count(DISTINCT id_expediteur) AS nb_actifs, taille_cohorte,
       round(10000 * nb_actifs / taille_cohorte) / 100 AS retention_pct,
       sum(montant_fcfa)::BIGINT AS volume_fcfa
FROM lignes JOIN tailles USING (cohorte) GROUP BY cohorte, anciennete_mois, taille_cohorte
