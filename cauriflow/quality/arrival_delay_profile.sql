SELECT mois_recu AS annee_mois, operateur, n AS nb_lignes,
       delais[(n * 50 + 99) // 100] AS p50_s,
       delais[(n * 90 + 99) // 100] AS p90_s,
       delais[(n * 99 + 99) // 100] AS p99_s,
       delais[n] AS delai_max_s
FROM (
  SELECT strftime(recu_le, '%Y-%m') AS mois_recu, operateur, count(*) AS n,
         list_sort(list(date_sub('second', date_heure, recu_le))) AS delais
  FROM datees WHERE date_heure BETWEEN recu_le - INTERVAL 90 DAY AND recu_le GROUP BY ALL)
