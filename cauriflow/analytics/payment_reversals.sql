WITH reussis AS (
  SELECT id_transaction, operateur, min(date_heure) AS paye_le, max(montant_fcfa) AS montant
  FROM datees WHERE statut = 'Succès' AND id_transaction IS NOT NULL GROUP BY ALL
), annulations AS (
  SELECT id_transaction, max(emis_le) AS annule_le FROM avis_statut WHERE statut <> ''
  GROUP BY ALL HAVING arg_max(statut, (emis_le, id_avis)) IN ('Annulé', 'Échec'))
SELECT strftime(paye_le, '%Y-%m') AS annee_mois, operateur, count(*) AS nb_succes,
       count(annule_le) AS nb_annules,
       round(10000 * nb_annules / nb_succes) / 100 AS taux_annulation_pct,
       coalesce(sum(montant) FILTER (annule_le IS NOT NULL), 0)::BIGINT AS volume_annule_fcfa,
       max(date_sub('second', paye_le, annule_le)) AS delai_max_s
FROM reussis LEFT JOIN annulations USING (id_transaction) GROUP BY annee_mois, operateur
