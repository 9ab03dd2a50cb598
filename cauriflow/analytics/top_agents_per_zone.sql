SELECT annee_mois, zone_expediteur, id_agent, sum(montant_fcfa)::BIGINT AS volume_fcfa,
       count(DISTINCT id_expediteur) AS nb_expediteurs,
       round(10000 * volume_fcfa::DOUBLE
             / sum(volume_fcfa) OVER (PARTITION BY annee_mois, zone_expediteur)) / 100
         AS part_zone_pct,
       rank() OVER (PARTITION BY annee_mois, zone_expediteur ORDER BY volume_fcfa DESC) AS rang
FROM datees WHERE statut = 'Succès' AND zone_expediteur IS NOT NULL AND id_agent <> 'SANS_AGENT'
GROUP BY annee_mois, zone_expediteur, id_agent
QUALIFY rang <= 3
