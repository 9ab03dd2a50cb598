SELECT id_transaction, montant_fcfa, statut, operateur AS nom_operateur, date_heure::DATE AS jour,
       zone_expediteur AS nom_zone, region
FROM propres LEFT JOIN zones_regions r ON r.nom_zone = zone_expediteur
