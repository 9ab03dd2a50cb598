SELECT id_transaction, recu_le, texte,
       CASE WHEN retenu IS NOT NULL THEN retenu.nom WHEN texte IS NULL THEN 'absente'
            WHEN lue IS NULL THEN 'illisible' ELSE 'invraisemblable' END AS defaut,
       date_heure AS date_proposee, retenu IS NULL AS estimee
FROM reparees WHERE defaut <> 'aucun'
