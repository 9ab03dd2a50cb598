SELECT DISTINCT strftime(date_heure, '%Y%m%d')::BIGINT AS id_date, date_heure::DATE AS jour,
       month(date_heure)::INT AS mois,
       ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
        'Octobre', 'Novembre', 'Décembre'][mois] AS nom_mois,
       isodow(date_heure) >= 6 AS est_weekend
FROM datees
