WITH registre AS (
  SELECT * FROM journal_agents WHERE id_agent <> 'SANS_AGENT'
  QUALIFY id_changement = max(id_changement) OVER (PARTITION BY id_agent, effet_le))
SELECT annee_mois,
       CASE WHEN p.id_agent = 'SANS_AGENT' THEN 'sans_agent' WHEN actif IS NULL THEN 'non_inscrit'
            WHEN actif THEN 'actif' ELSE 'inactif' END AS etat,
       nullif(categorie, '') AS categorie, count(*) AS nb_lignes,
       count(DISTINCT nullif(p.id_agent, 'SANS_AGENT')) AS nb_agents,
       sum(montant_fcfa)::BIGINT AS volume_fcfa
FROM (SELECT * FROM datees WHERE statut = 'Succès') p
ASOF LEFT JOIN registre r ON p.id_agent = r.id_agent AND date_heure >= effet_le
GROUP BY ALL
