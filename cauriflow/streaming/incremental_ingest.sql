WITH remplies AS (
  SELECT * EXCLUDE (motif) REPLACE (
    CASE WHEN strftime(try_cast(date_heure AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_heure
          AND length(date_heure) = 19 AND date_heure >= '0001'
         THEN try_cast(date_heure AS TIMESTAMP) END AS date_heure,
    trunc(coalesce(frais_fcfa, 0))::BIGINT AS frais_fcfa,
    coalesce(zone_beneficiaire, 'Inconnu') AS zone_beneficiaire,
    coalesce(id_agent, 'SANS_AGENT') AS id_agent)
  FROM csv_brutes WHERE montant_fcfa > 0)
SELECT *,
       hour(date_heure)::INT AS heure,
       month(date_heure)::INT AS mois,
       coalesce(isodow(date_heure) >= 6, false) AS est_weekend,
       montant_fcfa - frais_fcfa AS montant_net_fcfa,
       round_even(frais_fcfa / montant_fcfa * 100 * 100, 0) / 100 AS taux_frais_pct,
       (zone_expediteur IS DISTINCT FROM zone_beneficiaire)::INT AS inter_ville
FROM remplies
