WITH fichiers AS (
  SELECT nom_fichier, any_value(champs) FILTER (est_entete) AS noms,
         bool_or(est_entete AND starts_with(ligne, chr(65279))) AS avec_bom,
         count(*) FILTER (NOT est_entete AND trim(ligne, ' ') <> '') AS nb_lignes,
         ['id_transaction', 'date_heure', 'operateur', 'montant_fcfa', 'frais_fcfa',
          'zone_expediteur', 'zone_beneficiaire', 'id_agent', 'statut', 'type_transaction',
          'id_expediteur', 'id_beneficiaire', 'motif'] AS attendus
  FROM csv_champs GROUP BY nom_fichier
), ecarts AS (
  SELECT *, [nom FOR nom IN attendus IF NOT list_contains(noms, nom)] AS absents,
         list_distinct([nom FOR nom IN noms IF NOT list_contains(attendus, nom)]) AS inconnus,
         [list_position(noms, nom) FOR nom IN attendus IF list_contains(noms, nom)] AS places
  FROM fichiers)
SELECT nom_fichier, coalesce(array_to_string(list_sort(absents), ','), '') AS colonnes_absentes,
       coalesce(array_to_string(list_sort(inconnus), ','), '') AS colonnes_inconnues,
       places <> list_sort(places) AS ordre_change, avec_bom, nb_lignes
FROM ecarts
