SELECT 'extraction' AS etape, 1 AS nb_tentatives, count(*) AS nb_lignes,
       coalesce(sum(montant_fcfa), 0)::BIGINT AS volume_fcfa
FROM brutes
UNION ALL SELECT 'transformation', 1, count(*), coalesce(sum(montant_fcfa), 0)::BIGINT FROM propres
UNION ALL SELECT 'chargement', 2, count(*), coalesce(sum(montant_fcfa), 0)::BIGINT FROM propres
UNION ALL SELECT 'rapport', 1, 1, coalesce(sum(montant_fcfa), 0)::BIGINT
FROM propres WHERE statut = 'Succès'
