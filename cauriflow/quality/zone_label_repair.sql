-- DuckDB counts edits in bytes, so each pair is first spelt with one byte per character.
WITH libelles AS (
  SELECT libelle, count(*) AS nb_occurrences
  FROM (SELECT unnest([zone_expediteur, zone_beneficiaire]) AS libelle FROM propres)
  WHERE libelle <> 'Inconnu' AND libelle NOT IN (SELECT nom_zone FROM zones_regions)
  GROUP BY libelle
), paires AS (
  SELECT libelle, unnest((SELECT list(nom_zone) FROM zones_regions)) AS nom_zone FROM libelles
), distances AS (
  SELECT libelle, nom_zone, lower(trim(libelle, ' ')) AS a, lower(trim(nom_zone, ' ')) AS b,
         array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS lettres,
         array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS octets,
         levenshtein(translate(a, lettres, octets), translate(b, lettres, octets))::INT AS distance
  FROM paires
), proches AS (
  SELECT * FROM distances WHERE distance <= 2
  QUALIFY row_number() OVER (PARTITION BY libelle ORDER BY distance, nom_zone) = 1)
SELECT libelle, nb_occurrences, nom_zone, distance FROM libelles LEFT JOIN proches USING (libelle)
