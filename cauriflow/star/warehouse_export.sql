SELECT id_transaction, montant_fcfa, statut, nom_operateur, jour, annee_mois, nom_zone, region
FROM etoile
