SELECT id_transaction, id_expediteur, date_heure, montant_fcfa,
       count(*) OVER un_jour AS nb_24h,
       (sum(montant_fcfa) OVER un_jour)::BIGINT AS volume_24h_fcfa,
       count(*) FILTER (statut = 'Échec') OVER un_jour AS nb_echecs_24h,
       count(*) OVER (suite RANGE INTERVAL 3599 SECOND PRECEDING) AS nb_1h,
       date_sub('second', max(date_heure) OVER avant, date_heure) AS ecart_precedent_s
FROM datees WHERE id_expediteur IS NOT NULL
WINDOW suite AS (PARTITION BY id_expediteur ORDER BY date_heure),
       un_jour AS (suite RANGE INTERVAL 86399 SECOND PRECEDING),
       avant AS (suite RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
