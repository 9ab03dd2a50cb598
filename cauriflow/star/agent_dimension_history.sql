WITH effectifs AS (
  SELECT * FROM journal_agents
  QUALIFY id_changement = max(id_changement) OVER (PARTITION BY id_agent, effet_le)
), debuts AS (
  SELECT * FROM effectifs
  QUALIFY lag((nom_zone, categorie, actif)) OVER (PARTITION BY id_agent ORDER BY effet_le)
    IS DISTINCT FROM (nom_zone, categorie, actif))
SELECT id_agent, (row_number() OVER suite)::INT AS num_version, nom_zone, categorie, actif,
       effet_le AS valide_du, lead(effet_le) OVER suite AS valide_au,
       valide_au IS NULL AS est_courant
FROM debuts WINDOW suite AS (PARTITION BY id_agent ORDER BY effet_le)
