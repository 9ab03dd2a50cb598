WITH expediteurs AS (
  SELECT id_expediteur, count(*) AS n, list_sort(list(montant_fcfa)) AS montants
  FROM propres GROUP BY id_expediteur HAVING n >= 10
), seuils AS (
  SELECT id_expediteur, montants[(n + 3) // 4] AS q1_fcfa, montants[(3 * n + 3) // 4] AS q3_fcfa,
         q3_fcfa + 3 * (q3_fcfa - q1_fcfa) AS seuil_fcfa
  FROM expediteurs)
SELECT id_transaction, id_expediteur, montant_fcfa, q1_fcfa, q3_fcfa, seuil_fcfa
FROM propres JOIN seuils USING (id_expediteur) WHERE montant_fcfa > seuil_fcfa
