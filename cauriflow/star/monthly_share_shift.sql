WITH mensuel AS (
  SELECT annee_mois, year(jour) * 12 + month(jour) AS numero, nom_operateur,
         coalesce(sum(montant_fcfa), 0)::BIGINT AS v
  FROM etoile WHERE statut = 'Succès' AND jour IS NOT NULL AND nom_operateur IS NOT NULL
  GROUP BY ALL)
SELECT c.annee_mois, c.nom_operateur, c.v AS volume_fcfa,
       round(10000 * c.v::DOUBLE / nullif(sum(c.v) OVER (PARTITION BY c.numero), 0)) / 100
         AS part_marche_pct,
       round(10000 * (c.v - m.v)::DOUBLE / nullif(m.v, 0)) / 100 AS croissance_mois_pct,
       round(10000 * (c.v - a.v)::DOUBLE / nullif(a.v, 0)) / 100 AS croissance_an_pct
FROM mensuel c
LEFT JOIN mensuel m ON m.nom_operateur = c.nom_operateur AND m.numero = c.numero - 1
LEFT JOIN mensuel a ON a.nom_operateur = c.nom_operateur AND a.numero = c.numero - 12
