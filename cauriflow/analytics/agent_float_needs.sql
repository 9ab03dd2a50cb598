WITH mouvements AS (
  SELECT *, date_heure::DATE AS jour,
         sum(CASE type_transaction WHEN 'Dépôt' THEN montant_fcfa ELSE -montant_fcfa END)
           OVER (PARTITION BY id_agent, jour ORDER BY date_heure) AS caisse
  FROM datees
  WHERE statut = 'Succès' AND type_transaction IN ('Dépôt', 'Retrait') AND id_agent <> 'SANS_AGENT')
SELECT annee_mois, id_agent, count(DISTINCT jour) AS nb_jours,
       coalesce(sum(montant_fcfa) FILTER (type_transaction = 'Dépôt'), 0)::BIGINT AS depots_fcfa,
       coalesce(sum(montant_fcfa) FILTER (type_transaction = 'Retrait'), 0)::BIGINT
         AS retraits_fcfa,
       greatest(-min(caisse), 0)::BIGINT AS besoin_especes_fcfa,
       greatest(max(caisse), 0)::BIGINT AS besoin_electronique_fcfa
FROM mouvements GROUP BY ALL
