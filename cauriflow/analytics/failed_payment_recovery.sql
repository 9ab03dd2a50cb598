WITH echecs AS (
  SELECT *, EXISTS (
    SELECT 1 FROM datees s
    WHERE s.statut = 'Succès' AND s.id_expediteur = e.id_expediteur
      AND s.id_beneficiaire = e.id_beneficiaire AND s.montant_fcfa = e.montant_fcfa
      AND date_sub('second', e.date_heure, s.date_heure) BETWEEN 1 AND 600) AS recupere
  FROM datees e WHERE statut = 'Échec')
SELECT operateur, count(*) AS nb_echecs, count(*) FILTER (recupere) AS nb_recuperes,
       round(10000 * nb_recuperes / nb_echecs) / 100 AS taux_recuperation_pct,
       coalesce(sum(montant_fcfa) FILTER (NOT recupere), 0)::BIGINT AS volume_perdu_fcfa
FROM echecs GROUP BY operateur
