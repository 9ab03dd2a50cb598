"""Labels and table schemas shared by all jobs.

Columns keep their French business names; the README has a glossary.
"""

# Payment statuses and types. They are compared exactly: case, spacing and accents matter.
SUCCESS = "Succès"
FAILURE = "Échec"
PENDING = "En attente"
CANCELLED = "Annulé"
TRANSFER = "Transfert"
DEPOSIT = "Dépôt"
WITHDRAWAL = "Retrait"

# Default values that cleaning uses for a missing recipient zone or agent.
UNKNOWN_ZONE = "Inconnu"
NO_AGENT = "SANS_AGENT"

RAW = "transactions_brutes"
CSV_LINES = "lignes_csv"
FACTS = "faits_transactions"
OPERATORS = "dim_operateur"
DATES = "dim_date"
ZONES = "dim_zone"
REGIONS = "zones_regions"
NOTICES = "avis_statut"
AGENT_LOG = "journal_agents"
INVESTIGATIONS = "enquetes"
WALLETS = "portefeuilles"

TABLE_SCHEMAS = {
    RAW: (
        "id_transaction string, date_heure string, operateur string, montant_fcfa bigint, "
        "frais_fcfa double, zone_expediteur string, zone_beneficiaire string, id_agent string, "
        "statut string, type_transaction string, id_expediteur bigint, id_beneficiaire bigint, "
        "motif string, recu_le timestamp_ntz"
    ),
    CSV_LINES: "nom_fichier string, num_ligne bigint, ligne string",
    FACTS: (
        "id_transaction string, id_operateur bigint, id_date bigint, id_zone_exp bigint, "
        "montant_fcfa bigint, statut string"
    ),
    OPERATORS: "id_operateur bigint, nom_operateur string",
    DATES: "id_date bigint, mois int, nom_mois string, jour date",
    ZONES: "id_zone bigint, nom_zone string, region string",
    REGIONS: "nom_zone string, region string",
    NOTICES: (
        "id_avis bigint, id_transaction string, statut string, emis_le timestamp_ntz, "
        "recu_le timestamp_ntz"
    ),
    AGENT_LOG: (
        "id_changement bigint, id_agent string, effet_le timestamp_ntz, nom_zone string, "
        "categorie string, actif boolean"
    ),
    INVESTIGATIONS: (
        "id_enquete bigint, id_transaction string, ouvert_le timestamp_ntz, fraude boolean"
    ),
    WALLETS: (
        "id_portefeuille bigint, operateur string, type_portefeuille string, "
        "solde_ouverture_fcfa bigint, porte_le timestamp_ntz, nouvel_operateur string"
    ),
}
