SELECT id_transaction, recu_le, statut, montant_fcfa, frais_fcfa
FROM propres WHERE id_transaction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_transaction
    ORDER BY recu_le DESC, statut DESC, montant_fcfa DESC, frais_fcfa DESC) = 1
