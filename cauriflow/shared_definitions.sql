-- Tables that the statements beside the jobs build on.
WITH brutes AS (
  SELECT * REPLACE (
    nullif(id_transaction, '') AS id_transaction,
    CASE WHEN strftime(try_cast(date_heure AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_heure
          AND length(date_heure) = 19 AND date_heure >= '0001'
         THEN try_cast(date_heure AS TIMESTAMP) END AS date_heure,
    nullif(operateur, '') AS operateur,
    CASE WHEN NOT isnan(frais_fcfa) THEN frais_fcfa END AS frais_fcfa,
    nullif(zone_expediteur, '') AS zone_expediteur,
    nullif(zone_beneficiaire, '') AS zone_beneficiaire,
    nullif(id_agent, '') AS id_agent,
    nullif(statut, '') AS statut,
    nullif(type_transaction, '') AS type_transaction,
    nullif(motif, '') AS motif)
  FROM transactions_brutes
), propres AS (
  SELECT * REPLACE (
    trunc(coalesce(frais_fcfa, 0))::BIGINT AS frais_fcfa,
    coalesce(zone_beneficiaire, 'Inconnu') AS zone_beneficiaire,
    coalesce(id_agent, 'SANS_AGENT') AS id_agent)
  FROM brutes WHERE montant_fcfa > 0
), datees AS (
  SELECT *, strftime(date_heure, '%Y-%m') AS annee_mois FROM propres WHERE date_heure IS NOT NULL
), reparees AS (
  SELECT nullif(id_transaction, '') AS id_transaction, id_expediteur, montant_fcfa, statut, recu_le,
         nullif(brute.date_heure, '') AS texte,
         CASE WHEN strftime(try_cast(texte AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = texte
               AND length(texte) = 19 AND texte >= '0001'
              THEN try_cast(texte AS TIMESTAMP) END AS lue,
         [essai FOR essai IN [
            {nom: 'aucun', instant: lue},
            {nom: 'autre_format', instant: try_strptime(texte, [
               '%d/%m/%Y %Hh%M', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])},
            {nom: 'heure_en_avance', instant: lue - INTERVAL 1 HOUR},
            {nom: 'annee_fausse', instant: list_max([lue + ecart::INTERVAL FOR ecart IN [
               '1 year', '365 days', '366 days', '-1 year', '-365 days', '-366 days']
               IF lue + ecart::INTERVAL <= recu_le])}]
          IF essai.instant BETWEEN recu_le - INTERVAL 90 DAY AND recu_le][1] AS retenu,
         coalesce(retenu['instant'], recu_le) AS date_heure
  FROM transactions_brutes brute WHERE montant_fcfa > 0
), comptabilises AS (
  SELECT *, CASE WHEN isfinite(frais_fcfa) THEN trunc(frais_fcfa)::BIGINT ELSE 0 END AS frais,
         CASE WHEN strftime(try_cast(date_heure AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_heure
               AND try_cast(date_heure AS TIMESTAMP) BETWEEN recu_le - INTERVAL 720 HOUR AND recu_le
              THEN try_cast(date_heure AS TIMESTAMP) ELSE recu_le END AS instant
  FROM transactions_brutes WHERE montant_fcfa > 0 AND id_transaction <> ''
  QUALIFY statut = 'Succès' AND row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY recu_le DESC, nullif(statut, '') DESC, montant_fcfa DESC, nullif(date_heure, '') DESC,
             nullif(type_transaction, '') DESC, id_expediteur DESC, id_beneficiaire DESC,
             frais DESC) = 1
), etoile AS (
  SELECT f.*, nom_operateur, jour, mois, nom_mois, strftime(jour, '%Y-%m') AS annee_mois,
         nom_zone, region
  FROM faits_transactions f
  LEFT JOIN dim_operateur USING (id_operateur)
  LEFT JOIN dim_date USING (id_date)
  LEFT JOIN dim_zone ON id_zone = id_zone_exp
), csv_champs AS (
  SELECT *, num_ligne = min(num_ligne) OVER (PARTITION BY nom_fichier) AS est_entete,
         [CASE WHEN champ LIKE '"%"' THEN replace(champ[2:-2], '""', '"') ELSE champ END
          FOR champ IN regexp_extract_all(
            ',' || CASE WHEN est_entete THEN regexp_replace(ligne, '^\x{FEFF}', '') ELSE ligne END,
            ',("(?:[^"]|"")*"|[^,]*)', 1)] AS champs
  FROM lignes_csv
), csv_valeurs AS (
  SELECT l.nom_fichier, l.num_ligne, l.ligne, h.champs AS noms,
         [CASE WHEN champ NOT IN (
            '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN champ END
          FOR champ IN l.champs] AS valeurs
  FROM csv_champs l JOIN csv_champs h USING (nom_fichier)
  WHERE h.est_entete AND NOT l.est_entete AND trim(l.ligne, ' ') <> ''
), csv_lignes AS (
  SELECT *, valeurs[list_position(noms, 'montant_fcfa')] AS montant,
         valeurs[list_position(noms, 'frais_fcfa')] AS frais,
         CASE WHEN len(valeurs) > len(noms) THEN 'champs_en_trop'
              WHEN NOT regexp_full_match(montant, '-?[0-9]+(\.[0-9]+)?') THEN 'montant_illisible'
              WHEN NOT regexp_full_match(montant, '-?[0-9]+(\.0+)?') THEN 'montant_fractionnaire'
              WHEN NOT regexp_full_match(frais, '-?[0-9]+(\.[0-9]+)?') THEN 'frais_illisible'
         END AS raison
  FROM csv_valeurs
), csv_brutes AS (
  SELECT valeurs[list_position(noms, 'id_transaction')] AS id_transaction,
         valeurs[list_position(noms, 'date_heure')] AS date_heure,
         valeurs[list_position(noms, 'operateur')] AS operateur,
         try_cast(split_part(montant, '.', 1) AS BIGINT) AS montant_fcfa,
         try_cast(frais AS DOUBLE) AS frais_fcfa,
         valeurs[list_position(noms, 'zone_expediteur')] AS zone_expediteur,
         valeurs[list_position(noms, 'zone_beneficiaire')] AS zone_beneficiaire,
         valeurs[list_position(noms, 'id_agent')] AS id_agent,
         valeurs[list_position(noms, 'statut')] AS statut,
         valeurs[list_position(noms, 'motif')] AS motif
  FROM csv_lignes WHERE raison IS NULL
)
