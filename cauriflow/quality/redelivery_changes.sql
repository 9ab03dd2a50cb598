WITH versions AS (
  SELECT *, row_number() OVER (
    PARTITION BY id_transaction ORDER BY recu_le DESC, statut DESC, montant_fcfa DESC) AS age
  FROM propres WHERE id_transaction IS NOT NULL
), ids AS (
  SELECT strftime(min(recu_le), '%Y-%m') AS annee_mois, count(*) AS n,
         count(DISTINCT coalesce(statut, '')) AS statuts, count(DISTINCT montant_fcfa) AS montants,
         count(DISTINCT frais_fcfa) AS frais,
         sum(montant_fcfa) FILTER (statut = 'Succès' AND age > 1) AS en_trop
  FROM versions GROUP BY id_transaction)
SELECT annee_mois, count(*) AS nb_ids, sum(n)::BIGINT AS nb_lignes,
       count(*) FILTER (n > 1) AS nb_ids_relivres,
       count(*) FILTER (statuts > 1) AS nb_statut_change,
       count(*) FILTER (montants > 1) AS nb_montant_change,
       count(*) FILTER (frais > 1) AS nb_frais_change,
       coalesce(sum(en_trop), 0)::BIGINT AS volume_surcompte_fcfa
FROM ids GROUP BY annee_mois
