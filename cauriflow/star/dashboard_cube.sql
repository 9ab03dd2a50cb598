SELECT grouping(annee_mois, region, nom_operateur)::INT AS niveau, annee_mois, region,
       nom_operateur, count(id_transaction) AS nb_transactions,
       count(*) FILTER (statut = 'Échec') AS nb_echecs,
       coalesce(sum(montant_fcfa) FILTER (statut = 'Succès'), 0)::BIGINT AS volume_fcfa
FROM etoile GROUP BY CUBE (annee_mois, region, nom_operateur) HAVING count(*) > 0
