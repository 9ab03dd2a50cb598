WITH volumes AS (
  SELECT id_expediteur, annee_mois, date_trunc('month', date_heure) AS debut, operateur,
         sum(montant_fcfa) AS v
  FROM datees WHERE statut = 'Succès' AND id_expediteur IS NOT NULL AND operateur IS NOT NULL
  GROUP BY ALL
), principaux AS (
  SELECT id_expediteur, annee_mois, debut, first(operateur ORDER BY v DESC, operateur) AS principal,
         sum(v) AS v
  FROM volumes GROUP BY ALL)
SELECT a.annee_mois, a.principal AS operateur_avant, b.principal AS operateur_apres,
       count(*) AS nb_expediteurs, sum(a.v)::BIGINT AS volume_fcfa
FROM principaux a LEFT JOIN principaux b
  ON b.id_expediteur = a.id_expediteur AND b.debut = a.debut + INTERVAL 1 MONTH
GROUP BY ALL
