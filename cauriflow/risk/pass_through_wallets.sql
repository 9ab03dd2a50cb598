WITH lignes AS (
  SELECT * FROM datees WHERE statut = 'Succès' AND id_expediteur <> id_beneficiaire
), recus AS (
  SELECT id_beneficiaire, montant_fcfa, (
    SELECT min(date_sub('second', r.date_heure, s.date_heure)) FROM lignes s
    WHERE s.id_expediteur = r.id_beneficiaire AND s.type_transaction IN ('Transfert', 'Retrait')
      AND date_sub('second', r.date_heure, s.date_heure) BETWEEN 1 AND 3600
      AND 5 * s.montant_fcfa BETWEEN 4 * r.montant_fcfa AND 5 * r.montant_fcfa) AS delai
  FROM lignes r WHERE type_transaction = 'Transfert')
SELECT id_beneficiaire AS id_portefeuille, count(*) AS nb_recus, count(delai) AS nb_transmis,
       (sum(montant_fcfa) FILTER (delai IS NOT NULL))::BIGINT AS volume_transmis_fcfa,
       min(delai) AS delai_min_s
FROM recus GROUP BY id_beneficiaire HAVING nb_transmis > 0
