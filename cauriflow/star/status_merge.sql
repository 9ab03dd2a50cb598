WITH decisifs AS (
  SELECT id_transaction, arg_max(statut, (emis_le, id_avis)) AS statut
  FROM avis_statut WHERE id_transaction <> '' AND statut <> '' GROUP BY id_transaction)
SELECT f.* REPLACE (coalesce(d.statut, f.statut) AS statut), f.statut AS ancien_statut,
       coalesce(d.statut, f.statut) IS DISTINCT FROM f.statut AS modifie
FROM faits_transactions f LEFT JOIN decisifs d USING (id_transaction)
