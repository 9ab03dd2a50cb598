SELECT operateur, type_transaction, n AS nb_lignes,
       montants[(n * 25 + 99) // 100] AS p25,
       montants[(n * 50 + 99) // 100] AS p50,
       montants[(n * 75 + 99) // 100] AS p75,
       montants[(n * 95 + 99) // 100] AS p95,
       montants[(n * 99 + 99) // 100] AS p99,
       montants[n] AS montant_max
FROM (
  SELECT operateur, type_transaction, count(*) AS n, list_sort(list(montant_fcfa)) AS montants
  FROM propres WHERE statut = 'Succès' GROUP BY ALL)
