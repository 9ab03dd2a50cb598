SELECT *,
       hour(date_heure)::INT AS heure,
       month(date_heure)::INT AS mois,
       coalesce(isodow(date_heure) >= 6, false) AS est_weekend,
       montant_fcfa - frais_fcfa AS montant_net_fcfa,
       round_even(frais_fcfa / montant_fcfa * 100 * 100, 0) / 100 AS taux_frais_pct,
       (zone_expediteur IS DISTINCT FROM zone_beneficiaire)::INT AS inter_ville
FROM propres
