WITH cumuls AS (
  SELECT id_expediteur, date_heure::DATE AS jour, recu_le,
         sum(montant_fcfa) OVER arrivee AS cumul, count(*) OVER arrivee AS n
  FROM datees
  WHERE statut = 'Succès' AND id_expediteur IS NOT NULL
    AND recu_le BETWEEN date_heure AND date_heure + INTERVAL 48 HOUR
  WINDOW arrivee AS (PARTITION BY id_expediteur, date_heure::DATE ORDER BY recu_le))
SELECT id_expediteur, jour, min(recu_le) AS alerte_le, min(cumul)::BIGINT AS cumul_fcfa,
       min(n) AS nb_lignes
FROM cumuls WHERE cumul > 500000 GROUP BY id_expediteur, jour
