WITH flux AS (
  SELECT annee_mois, coalesce(zone_expediteur, 'Inconnu') AS de, zone_beneficiaire AS vers,
         montant_fcfa
  FROM datees WHERE statut = 'Succès')
SELECT annee_mois, nom_zone,
       coalesce(sum(montant_fcfa) FILTER (de = vers), 0)::BIGINT AS interne_fcfa,
       coalesce(sum(montant_fcfa) FILTER (vers <> nom_zone), 0)::BIGINT AS sortant_fcfa,
       coalesce(sum(montant_fcfa) FILTER (de <> nom_zone), 0)::BIGINT AS entrant_fcfa,
       entrant_fcfa - sortant_fcfa AS solde_fcfa,
       (sum(solde_fcfa) OVER (PARTITION BY nom_zone ORDER BY annee_mois))::BIGINT
         AS solde_cumule_fcfa
FROM (SELECT *, unnest(list_distinct([de, vers])) AS nom_zone FROM flux)
GROUP BY annee_mois, nom_zone
