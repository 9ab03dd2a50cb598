SELECT nom_mois, nom_operateur, sum(montant_fcfa)::BIGINT AS volume_fcfa,
       count(id_transaction) AS nb_transactions,
       rank() OVER (PARTITION BY mois ORDER BY sum(montant_fcfa) DESC NULLS FIRST) AS rang_mensuel
FROM etoile WHERE statut = 'Succès' AND jour IS NOT NULL AND nom_operateur IS NOT NULL
GROUP BY mois, nom_mois, nom_operateur
ORDER BY mois, rang_mensuel, nom_operateur
