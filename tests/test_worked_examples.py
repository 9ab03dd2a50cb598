"""Test jobs on small inputs against hand-computed results, covering ties, nulls and boundary values."""

import math
from datetime import date, datetime, timedelta

import pytest

from cauriflow import schemas
from cauriflow.jobs import get_all_jobs
from cauriflow.quality.deliveries import EXPECTED_HEADER
from cauriflow.schemas import CANCELLED, DEPOSIT, FAILURE, PENDING, SUCCESS, WITHDRAWAL
from tests.rows import START, collect_multiset, payment, write_tables

JANUARY_31 = date(2024, 1, 31)
FEBRUARY_6 = date(2024, 2, 6)
FEBRUARY_7 = date(2024, 2, 7)
STAR = {
    schemas.OPERATORS: [(1, "A"), (2, "A"), (3, "B")],
    schemas.DATES: [
        (1, 1, "Janvier", JANUARY_31),
        (2, 2, "Février", FEBRUARY_6),
        (3, 2, "Février", FEBRUARY_7),
    ],
    schemas.ZONES: [
        (1, "Nordville", "Nord"),
        (2, "Sudville", None),
        (3, "Unused", "Est"),
    ],
    schemas.FACTS: [
        ("T1", 1, 1, 1, 100, SUCCESS),
        ("T2", 2, 2, 2, 300, SUCCESS),
        ("T3", 3, 2, 1, 400, SUCCESS),
        ("T4", 1, 1, 1, 50, FAILURE),
        (None, None, 9, 9, 200, SUCCESS),
        ("T6", 9, None, 9, None, SUCCESS),
    ],
}


def after_start(**offset: float) -> datetime:
    return START + timedelta(**offset)


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name: str, columns: str, *payments: dict, **tables: list):
        input_dir = write_tables(tmp_path, {schemas.RAW: list(payments)} | tables)
        return collect_multiset(
            get_all_jobs()[job_name](spark, input_dir), *columns.split()
        )

    return run_job


def test_headline_kpis(result):
    assert result(
        "headline_kpis", "indicateur libelle valeur", **STAR
    ) == collect_multiset(
        [
            ("volume_total", None, 1_000),
            ("operateur_leader", "A", 50),
            ("zone_active", "Nordville", 62.5),
            ("meilleur_taux_succes", "B", 100),
        ]
    )


def test_dashboard_cube(result):
    columns = "niveau region nb_transactions nb_echecs volume_fcfa"
    cells = result("dashboard_cube", columns, **STAR)
    assert {cell for cell in cells if cell[0] in (5, 7)} == {
        (5, "Nord", 3, 1, 500),
        (5, None, 2, 0, 500),
        (7, None, 5, 1, 1_000),
    }


def test_monthly_share_shift(result):
    columns = (
        "annee_mois nom_operateur part_marche_pct croissance_mois_pct croissance_an_pct"
    )
    assert result("monthly_share_shift", columns, **STAR) == collect_multiset(
        [
            ("2024-01", "A", 100, None, None),
            ("2024-02", "A", 42.86, 200, None),
            ("2024-02", "B", 57.14, None, None),
        ]
    )


def test_rolling_daily_kpis(result):
    columns = "nom_operateur jour volume_mois_fcfa volume_7j_fcfa taux_echec_7j_pct"
    assert result("rolling_daily_kpis", columns, **STAR) == collect_multiset(
        [
            ("A", JANUARY_31, 100, 100, 50),
            ("A", FEBRUARY_6, 300, 400, 33.33),
            ("A", FEBRUARY_7, 300, 300, 0),
            ("B", JANUARY_31, 0, 0, None),
            ("B", FEBRUARY_6, 400, 400, 0),
            ("B", FEBRUARY_7, 400, 400, 0),
        ]
    )


def test_fact_integrity_check(result):
    columns = "cle nb_nuls nb_orphelins nb_cles_orphelines volume_perdu_fcfa nb_membres_inutilises"
    assert result("fact_integrity_check", columns, **STAR) == collect_multiset(
        [
            ("id_operateur", 1, 1, 1, 200, 0),
            ("id_date", 1, 1, 1, 200, 1),
            ("id_zone_exp", 0, 2, 1, 200, 1),
        ]
    )


def test_warehouse_reconciliation(result):
    rows = [
        payment("T1", montant_fcfa=100),
        payment("T1", montant_fcfa=99),
        payment("T2", montant_fcfa=301, date_heure=None),
        payment("T4", montant_fcfa=50, statut=""),
        payment("T5", montant_fcfa=7),
    ]
    columns = "annee_mois classe nb_ids ecart_fcfa"
    assert result(
        "warehouse_reconciliation", columns, *rows, **STAR
    ) == collect_multiset(
        [
            ("2024-01", "conforme", 1, 0),
            ("2024-02", "montant", 1, 1),
            ("2024-02", "absent_source", 1, -400),
            ("2024-01", "statut", 1, 0),
            ("2024-01", "absent_entrepot", 1, 7),
            (None, "absent_source", 1, 0),
        ]
    )


def test_audit_profile(result):
    rows = [
        payment(frais_fcfa=0.0, motif=""),
        payment(frais_fcfa=-0.0, motif=" "),
        payment(frais_fcfa=math.nan, motif="É"),
        payment(frais_fcfa=2.5, recu_le=after_start(seconds=60.9)),
    ]
    columns = "colonne nb_nuls nb_vides nb_distincts max_nombre min_texte max_texte"
    assert result("audit_profile", columns, *rows).keys() >= {
        ("frais_fcfa", 1, 0, 2, 2.5, None, None),
        ("motif", 1, 1, 2, None, " ", "É"),
        ("recu_le", 0, 0, 2, None, "2024-01-08 10:01:00", "2024-01-08 10:01:00"),
    }


def test_quality_checks(result):
    rows = [
        payment("T1"),
        payment("T1", statut="succès"),
        payment("", date_heure="8/1/2024"),
    ]
    rows += [
        payment("T2", montant_fcfa=1, id_agent=None),
        payment(None, montant_fcfa=0),
    ]
    assert result(
        "quality_checks", "controle nb_violations reussi", *rows
    ) == collect_multiset(
        [
            ("id_unique", 2, False),
            ("montant_positif", 0, True),
            ("champs_remplis", 0, True),
            ("statut_connu", 1, False),
            ("date_presente", 1, False),
        ]
    )


def test_csv_header_drift(result):
    drifted_header = ",".join(["canal", "canal", *reversed(EXPECTED_HEADER[:-1])])
    lines = [("a", 1, "﻿" + ",".join(EXPECTED_HEADER)), ("b", 1, drifted_header)]
    lines += [("b", 2, "  "), ("b", 3, "x"), ("b", 4, "x")]
    columns = "nom_fichier colonnes_absentes colonnes_inconnues ordre_change avec_bom nb_lignes"
    assert result("csv_header_drift", columns, lignes_csv=lines) == collect_multiset(
        [("a", "", "", False, True, 0), ("b", "motif", "canal", True, False, 2)]
    )


def test_agent_dimension_history(result):
    changes = [
        (1, "A1", after_start(days=2), None, "Agence", True),
        (2, "A1", after_start(days=2), None, "Kiosque", False),
        (3, "A1", START, None, "Kiosque", True),
        (4, "A1", after_start(days=1), None, "Kiosque", True),
    ]
    columns = "num_version categorie actif valide_du valide_au est_courant"
    assert result(
        "agent_dimension_history", columns, journal_agents=changes
    ) == collect_multiset(
        [
            (1, "Kiosque", True, START, after_start(days=2), False),
            (2, "Kiosque", False, after_start(days=2), None, True),
        ]
    )


def test_transfer_cycles(result):
    flows = [
        (3, 1),
        (1, 2),
        (1, 2),
        (2, 3),
        (2, 1),
        (1, 3),
        (3, None),
        (None, 2),
        (3, 3),
    ]
    rows = [
        payment(id_expediteur=sender, id_beneficiaire=recipient)
        for sender, recipient in flows
    ]
    rows.append(payment(id_expediteur=3, id_beneficiaire=2, statut=FAILURE))
    columns = "id_a id_b id_c volume_fcfa volume_circulaire_fcfa"
    assert result("transfer_cycles", columns, *rows) == collect_multiset(
        [(1, 2, 3, 4_000, 1_000)]
    )


def test_payment_time_repair(result):
    arrival = datetime(2024, 4, 3, 18, 7, 6)
    expected_repairs = {
        "2024-04-03 18:07:06": None,
        "2024-01-04 18:07:06": None,
        "2024-01-04 18:07:05": ("invraisemblable", arrival),
        "2025-04-04 18:05:04": ("annee_fausse", datetime(2024, 4, 3, 18, 5, 4)),
        "2023-04-04 18:05:04": ("annee_fausse", datetime(2024, 4, 3, 18, 5, 4)),
        "2023-04-03 18:05:04": ("annee_fausse", datetime(2024, 4, 3, 18, 5, 4)),
        "2024-04-03 19:07:06": ("heure_en_avance", arrival),
        "03/04/2024 18h05": ("autre_format", datetime(2024, 4, 3, 18, 5)),
        "soon": ("illisible", arrival),
        None: ("absente", arrival),
    }
    rows = [payment(date_heure=text, recu_le=arrival) for text in expected_repairs]
    assert result(
        "payment_time_repair", "texte defaut date_proposee", *rows
    ) == collect_multiset(
        [(text, *repair) for text, repair in expected_repairs.items() if repair]
    )


def test_arrival_delay_profile(result):
    rows = [
        payment(recu_le=after_start(seconds=delay))
        for delay in (-1, 0, 5, 5, 700, 365 * 86_400)
    ]
    rows.append(payment(operateur=""))
    columns = "operateur nb_lignes p50_s p90_s delai_max_s"
    assert result("arrival_delay_profile", columns, *rows) == collect_multiset(
        [("Alpha", 4, 5, 700, 700), (None, 1, 60, 60, 60)]
    )


def test_dormant_wallet_returns(result):
    rows = [payment(), payment(date_heure="2023-01-08 10:00:00")]
    rows += [payment(date_heure="2025-01-08 10:00:00", montant_fcfa=10**9)]
    for sender, days, amount in [
        (2, 59, 9_000),
        (3, 60, 3_000),
        (4, 61, 3_001),
        (None, 70, 1),
    ]:
        rows += [payment(id_expediteur=sender)]
        rows += [
            payment(
                at=after_start(days=days), id_expediteur=sender, montant_fcfa=amount
            )
        ]
    columns = "id_expediteur jours_depuis_dernier inhabituel"
    assert result("dormant_wallet_returns", columns, *rows) == collect_multiset(
        [(3, 60, False), (4, 61, True)]
    )


def test_volume_growth_accounting(result):
    transfers = [
        (1, 1, 100),
        (2, 1, 50),
        (3, 1, 20),
        (1, 2, 130),
        (2, 2, 40),
        (1, 4, 7),
        (None, 4, 9),
    ]
    rows = [
        payment(at=datetime(2024, month, 1), id_expediteur=sender, montant_fcfa=amount)
        for sender, month, amount in transfers
    ]
    rows.append(
        payment(date_heure="2023-01-08 10:00:00", id_expediteur=3, montant_fcfa=1)
    )
    growth_columns = "nouveaux_fcfa retours_fcfa hausses_fcfa baisses_fcfa departs_fcfa variation_fcfa"
    assert result(
        "volume_growth_accounting", f"annee_mois volume_fcfa {growth_columns}", *rows
    ) == collect_multiset(
        [
            ("2024-01", 171, 171, 0, 0, 0, 0, 171),
            ("2024-02", 170, 0, 0, 30, -10, -21, -1),
            ("2024-03", 0, 0, 0, 0, 0, -170, -170),
            ("2024-04", 7, 0, 7, 0, 0, 0, 7),
        ]
    )


def test_label_spelling_repair(result):
    rows = [
        payment(operateur=name)
        for name in ("Béta", "Béta", "beta ", "ALPHA", "Alpha", None)
    ]
    assert result(
        "label_spelling_repair", "libelle libelle_usuel nb_lignes", *rows
    ) == collect_multiset([("beta ", "Béta", 1), ("Alpha", "ALPHA", 1)])


def test_redelivery_changes(result):
    rows = [payment("T1"), payment("T1", frais_fcfa=10.9), payment(None), payment(None)]
    rows += [
        payment("T2"),
        payment("T2", after_start(days=30), statut=None),
        payment("T3"),
    ]
    columns = "annee_mois nb_ids nb_ids_relivres nb_statut_change nb_frais_change"
    assert result(
        "redelivery_changes", f"{columns} volume_surcompte_fcfa", *rows
    ) == collect_multiset([("2024-01", 3, 2, 1, 0, 2_000)])


def test_batch_distribution_drift(result):
    rows = [payment()] * 4 + [payment(at=after_start(days=28), operateur=None)] * 4
    rows.append(payment(at=after_start(days=57)))
    day = after_start(days=28).date()
    drift_index = round(2 * 0.8 * math.log(9), 6)
    stable_attributes = ("statut", "type_transaction", "chiffres_montant")
    assert result(
        "batch_distribution_drift", "jour_lot attribut indice derive", *rows
    ) == collect_multiset(
        [
            (day, "operateur", drift_index, True),
            *((day, name, 0, False) for name in stable_attributes),
        ]
    )


def test_payment_type_mix(result):
    rows = [payment(montant_fcfa=1, frais_fcfa=None), payment(statut=FAILURE)]
    rows += [payment(statut=PENDING), payment(montant_fcfa=799, type_transaction="")]
    columns = "type_transaction taux_echec_pct part_volume_pct part_frais_pct"
    assert result("payment_type_mix", columns, *rows) == collect_multiset(
        [("Transfert", 33.33, 0.13, 0), (None, 0, 99.88, 100)]
    )


def test_recurring_payments(result):
    days = {
        2: (0, 0, 20, 47, 67),
        3: (0, 20, 48, 68),
        4: (0, 4, 8, 12),
        None: (0, 7, 14, 21),
    }
    rows = [
        payment(at=after_start(days=day), id_beneficiaire=recipient)
        for recipient in days
        for day in days[recipient]
    ]
    columns = "id_beneficiaire nb_jours volume_fcfa periode_jours prochain_jour"
    assert result("recurring_payments", columns, *rows) == collect_multiset(
        [(2, 4, 5_000, 22, after_start(days=89).date())]
    )


def test_agent_float_needs(result):
    transactions = [
        (0, WITHDRAWAL, 900),
        (0, DEPOSIT, 600),
        (1, DEPOSIT, 800),
        (14, WITHDRAWAL, 200),
    ]
    rows = [
        payment(
            at=after_start(hours=hours), type_transaction=txn_type, montant_fcfa=amount
        )
        for hours, txn_type, amount in transactions
    ]
    rows.append(payment(type_transaction=DEPOSIT, id_agent=None))
    columns = "id_agent nb_jours besoin_especes_fcfa besoin_electronique_fcfa"
    assert result("agent_float_needs", columns, *rows) == collect_multiset(
        [("A1", 2, 300, 500)]
    )


def test_payment_reversals(result):
    issued_at = after_start(hours=1)
    status_updates = [
        ("T1", SUCCESS),
        ("T1", CANCELLED),
        ("T2", FAILURE),
        ("T2", SUCCESS),
        ("T1", None),
    ]
    notices = [
        (notice_id, *update, issued_at, issued_at)
        for notice_id, update in enumerate(status_updates)
    ]
    rows = [payment("T1"), payment("T1"), payment("T2"), payment("T3"), payment(None)]
    columns = "nb_succes nb_annules taux_annulation_pct volume_annule_fcfa delai_max_s"
    assert result(
        "payment_reversals", columns, *rows, avis_statut=notices
    ) == collect_multiset([(3, 1, 33.33, 1_000, 3_600)])


def test_double_debit_suspects(result):
    txn_offsets = [
        ("T2", 0),
        ("T1", 0),
        ("T1", 0),
        ("T3", 60),
        ("T4", 121),
        (None, 122),
    ]
    rows = [
        payment(txn_id, after_start(seconds=seconds)) for txn_id, seconds in txn_offsets
    ]
    assert result(
        "double_debit_suspects", "id_transaction id_precedent ecart_s", *rows
    ) == collect_multiset([("T2", "T1", 0), ("T3", "T2", 60)])


def test_amount_outliers(result):
    amounts = {
        1: [10] * 3 + [20] * 5 + [50, 51],
        2: [1] * 8 + [99],
        None: [1] * 9 + [99],
    }
    rows = [
        payment(id_expediteur=sender, montant_fcfa=amount)
        for sender in amounts
        for amount in amounts[sender]
    ]
    columns = "id_expediteur montant_fcfa q1_fcfa q3_fcfa seuil_fcfa"
    assert result("amount_outliers", columns, *rows) == collect_multiset(
        [(1, 51, 10, 20, 50)]
    )


def test_failed_payment_recovery(result):
    rows = []
    for sender, seconds in [(1, 0), (3, 1), (4, 600), (5, 601), (None, 5)]:
        rows += [payment(id_expediteur=sender, statut=FAILURE)]
        rows += [
            payment(
                at=after_start(seconds=seconds), id_expediteur=sender, operateur="Other"
            )
        ] * 2
    columns = "operateur nb_echecs nb_recuperes volume_perdu_fcfa"
    assert result("failed_payment_recovery", columns, *rows) == collect_multiset(
        [("Alpha", 5, 2, 3_000)]
    )


def test_fee_revenue(result):
    fees = [(999, 999.9), (1, 2.0), (1_000, math.nan), (1_000, None), (6_000, -10.9)]
    rows = [payment(montant_fcfa=amount, frais_fcfa=fee) for amount, fee in fees]
    columns = (
        "tranche_min frais_total_fcfa taux_effectif_pct nb_frais_absents nb_net_negatif"
    )
    assert result("fee_revenue", columns, *rows) == collect_multiset(
        [(1, 1_001, 100.1, 0, 1), (1_000, -10, -0.13, 2, 0)]
    )


def test_zone_net_flows(result):
    rows = [
        payment(zone_beneficiaire=None),
        payment(zone_expediteur="", zone_beneficiaire=None),
    ]
    rows.append(payment(at=datetime(2024, 2, 1), zone_beneficiaire="Nordville"))
    columns = "annee_mois nom_zone interne_fcfa solde_fcfa solde_cumule_fcfa"
    assert result("zone_net_flows", columns, *rows) == collect_multiset(
        [
            ("2024-01", "Nordville", 0, -1_000, -1_000),
            ("2024-01", "Inconnu", 1_000, 1_000, 1_000),
            ("2024-02", "Nordville", 1_000, 0, -1_000),
        ]
    )


WALLETS = [(1, "B", "Agent", 1_500, None, None), (2, "B", "", None, START, "A")]


def test_operator_settlement(result):
    rows = [
        payment("T0", after_start(seconds=-1)),
        payment("T1"),
        payment("T1", montant_fcfa=1_001),
    ]
    rows += [
        payment(
            "T2", id_expediteur=2, id_beneficiaire=1, recu_le=after_start(hours=720)
        )
    ]
    rows += [
        payment("T3", recu_le=after_start(hours=721)),
        payment("T4", id_beneficiaire=None),
    ]
    columns = "jour operateur_a nb_transferts a_vers_b_fcfa net_fcfa"
    assert result(
        "operator_settlement", columns, *rows, portefeuilles=WALLETS
    ) == collect_multiset(
        [(START.date(), "A", 2, 1_000, -1), (FEBRUARY_7, "A", 1, 0, -1_000)]
    )


def test_emoney_outstanding(result):
    rows = [payment("T1"), payment("T1"), payment("T2", id_beneficiaire=None)]
    columns = (
        "jour operateur type_portefeuille encours_fcfa nb_decouverts decouvert_fcfa"
    )
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(182)]
    balances_before = [("B", "Agent", 1_500, 0, 0), ("B", None, 0, 0, 0)]
    balances_after = [("B", "Agent", 0, 1, -500), ("A", None, 990, 0, 0)]
    assert result(
        "emoney_outstanding", columns, *rows, portefeuilles=WALLETS
    ) == collect_multiset(
        [
            (day, *balance)
            for day in days
            for balance in (balances_before if day < START.date() else balances_after)
        ]
    )


def test_payment_type_backfill(result):
    rows = [
        payment("T1", type_transaction=DEPOSIT),
        payment("T1", type_transaction=WITHDRAWAL),
    ]
    rows += [
        payment("T2"),
        payment("T2", after_start(days=1), type_transaction=""),
        payment(None),
    ]
    expected_types = {"T1": WITHDRAWAL, "T2": schemas.TRANSFER}
    assert result(
        "payment_type_backfill", "id_transaction nom_type", *rows, **STAR
    ) == collect_multiset(
        [
            (txn_id, expected_types.get(txn_id, "Inconnu"))
            for txn_id, *_ in STAR[schemas.FACTS]
        ]
    )


def test_agent_category_volume(result):
    changes = [
        (2, "A1", START, "Nordville", "Boutique", True),
        (1, "A1", START, "Nordville", "Kiosque", True),
        (3, "A1", after_start(hours=1), "Nordville", None, False),
    ]
    rows = [
        payment(at=after_start(seconds=-1), montant_fcfa=1),
        payment(montant_fcfa=10),
        payment(at=after_start(hours=1), montant_fcfa=100),
        payment(id_agent=""),
        payment(id_agent="SANS_AGENT"),
    ]
    columns = "etat categorie nb_lignes nb_agents volume_fcfa"
    assert result(
        "agent_category_volume", columns, *rows, journal_agents=changes
    ) == collect_multiset(
        [
            ("non_inscrit", None, 1, 1, 1),
            ("actif", "Boutique", 1, 1, 10),
            ("inactif", None, 1, 1, 100),
            ("sans_agent", None, 2, 0, 2_000),
        ]
    )


def test_amount_percentiles(result):
    rows = [
        *(payment(montant_fcfa=amount) for amount in (70, 20, 10, 20, 0)),
        payment(montant_fcfa=900, statut=FAILURE),
        payment(montant_fcfa=5, operateur=""),
        payment(montant_fcfa=9, operateur=None),
    ]
    columns = "operateur nb_lignes p25 p50 p75 p95 p99 montant_max"
    assert result("amount_percentiles", columns, *rows) == collect_multiset(
        [("Alpha", 4, 10, 20, 20, 70, 70, 70), (None, 2, 5, 5, 9, 9, 9, 9)]
    )


def test_failure_hotspots(result):
    missing_labels = {"type_transaction": None, "zone_expediteur": ""}
    status_counts = {"Alpha": (3, 27), "Beta": (3, 26), "Gamma": (0, 61)}
    rows = [
        payment(operateur=operator, statut=status, **missing_labels)
        for operator, (failure_count, success_count) in status_counts.items()
        for status in [FAILURE] * failure_count + [SUCCESS] * success_count
    ]
    columns = (
        "operateur type_transaction zone_expediteur heure nb_lignes nb_echecs facteur"
    )
    assert result("failure_hotspots", columns, *rows) == collect_multiset(
        [("Alpha", None, None, None, 30, 3, 2), ("Alpha", None, None, 10, 30, 3, 2)]
    )


def test_hourly_activity_profile(result):
    saturday = datetime(2024, 1, 13)
    rows = [
        payment(at=saturday - timedelta(seconds=1)),
        payment(at=saturday, statut=FAILURE),
        payment(at=saturday + timedelta(hours=25, seconds=-1), statut=None),
        payment(at=saturday + timedelta(hours=47), montant_fcfa=7),
        payment(date_heure=None),
    ]
    columns = "est_weekend heure nb_lignes part_lignes_pct volume_fcfa taux_echec_pct"
    assert result("hourly_activity_profile", columns, *rows) == collect_multiset(
        [
            (False, 23, 1, 100, 1_000, 0),
            (True, 0, 2, 66.67, 0, 50),
            (True, 23, 1, 33.33, 7, 0),
        ]
    )


def test_inter_city_corridors(result):
    flows = [("N", "S", 100), ("N", "E", 100), ("N", "O", 50), ("S", "N", 30)]
    excluded_flows = [("N", "N", 1), ("N", "Inconnu", 1), ("N", None, 1), ("", "N", 1)]
    rows = [
        payment(
            zone_expediteur=origin, zone_beneficiaire=destination, montant_fcfa=amount
        )
        for origin, destination, amount in flows + excluded_flows
    ]
    columns = (
        "zone_expediteur zone_beneficiaire part_sortante_pct rang volume_retour_fcfa"
    )
    assert result("inter_city_corridors", columns, *rows) == collect_multiset(
        [
            ("N", "S", 40, 1, 30),
            ("N", "E", 40, 1, 0),
            ("N", "O", 20, 3, 0),
            ("S", "N", 100, 1, 100),
        ]
    )


def test_late_arrival_restatement(result):
    report_cutoff = datetime(2024, 1, 9, 6)
    rows = [
        payment(montant_fcfa=300, recu_le=report_cutoff - timedelta(microseconds=1)),
        payment(montant_fcfa=100, recu_le=report_cutoff),
        payment(statut=None, recu_le=after_start(days=3)),
        payment(at=after_start(days=1), montant_fcfa=50, recu_le=after_start(days=5)),
    ]
    columns = "nb_a_temps nb_tardives volume_initial_fcfa volume_final_fcfa revision_pct complet_le"
    assert result("late_arrival_restatement", columns, *rows) == collect_multiset(
        [
            (1, 2, 300, 400, 33.33, after_start(days=3)),
            (0, 1, 0, 50, None, after_start(days=5)),
        ]
    )


def test_operator_outage_periods(result):
    def make_payments(
        hour_offset: int, failure_count: int, success_count: int = 0, **overrides
    ) -> list[dict]:
        statuses = [FAILURE] * failure_count + [SUCCESS] * success_count
        return [
            payment(at=after_start(hours=hour_offset), statut=status, **overrides)
            for status in statuses
        ]

    overnight = (
        make_payments(13, 2, 2)
        + make_payments(14, 1, id_expediteur=3)
        + make_payments(14, 1, id_expediteur=None)
    )
    non_outage = (
        make_payments(17, 2, 3)
        + make_payments(20, 1)
        + make_payments(22, 2, operateur=None)
    )
    columns = "debut fin nb_lignes nb_echecs volume_echoue_fcfa nb_expediteurs"
    rows = overnight + make_payments(16, 2) + non_outage
    assert result("operator_outage_periods", columns, *rows) == collect_multiset(
        [
            (after_start(hours=13), after_start(hours=15), 6, 4, 4_000, 2),
            (after_start(hours=16), after_start(hours=17), 2, 2, 2_000, 1),
        ]
    )


def test_operator_switching(result):
    rows = [
        payment(operateur="Beta", montant_fcfa=100),
        payment(montant_fcfa=100),
        payment(at=datetime(2024, 2, 1), operateur="Beta", montant_fcfa=50),
        payment(id_expediteur=2, montant_fcfa=10),
        payment(at=datetime(2024, 2, 1), id_expediteur=2, operateur=""),
        payment(at=datetime(2024, 3, 1), id_expediteur=2, montant_fcfa=20),
        payment(id_expediteur=None),
    ]
    columns = "annee_mois operateur_avant operateur_apres nb_expediteurs volume_fcfa"
    assert result("operator_switching", columns, *rows) == collect_multiset(
        [
            ("2024-01", "Alpha", "Beta", 1, 200),
            ("2024-02", "Beta", None, 1, 50),
            ("2024-01", "Alpha", None, 1, 10),
            ("2024-03", "Alpha", None, 1, 20),
        ]
    )


def test_pending_resolution(result):
    rows = [
        payment("T1", statut=PENDING),
        payment("T1", after_start(seconds=10), statut=PENDING),
        payment("T2", statut=PENDING),
        payment("T3", statut=PENDING, operateur=None),
        payment("", statut=PENDING),
    ]
    status_updates = [
        (1, "T1", FAILURE, -1),
        (3, "T1", FAILURE, 0),
        (2, "T1", SUCCESS, 0),
        (4, "T2", CANCELLED, 5),
        (5, "T2", FAILURE, 61),
        (5, "T2", FAILURE, 61),
    ]
    notices = [
        (*update, after_start(seconds=delay), after_start(hours=1))
        for *update, delay in status_updates
    ]
    columns = "operateur nb_en_attente nb_succes nb_echecs nb_sans_issue delai_moyen_s delai_max_s"
    assert result(
        "pending_resolution", columns, *rows, avis_statut=notices
    ) == collect_multiset(
        [("Alpha", 2, 1, 1, 0, 30.5, 61), (None, 1, 0, 0, 1, None, None)]
    )


def test_sender_cohort_retention(result):
    senders_by_time = {
        datetime(2023, 12, 31, 23, 59, 59): (1, 2, 3, None),
        datetime(2024, 1, 1): (1, 1),
        datetime(2024, 2, 1): (2, 4),
    }
    rows = [
        payment(at=ts, id_expediteur=sender)
        for ts in senders_by_time
        for sender in senders_by_time[ts]
    ]
    columns = (
        "cohorte anciennete_mois nb_actifs taille_cohorte retention_pct volume_fcfa"
    )
    assert result("sender_cohort_retention", columns, *rows) == collect_multiset(
        [
            ("2023-12", 0, 3, 3, 100, 3_000),
            ("2023-12", 1, 1, 3, 33.33, 2_000),
            ("2023-12", 2, 1, 3, 33.33, 1_000),
            ("2024-02", 0, 1, 1, 100, 1_000),
        ]
    )


def test_sender_concentration(result):
    transfers = [(1, 400), (1, 400), (2, 300), (3, 300), (4, 200), (None, 9_000)]
    rows = [
        payment(id_expediteur=sender, montant_fcfa=amount)
        for sender, amount in transfers
    ]
    columns = "id_expediteur volume_fcfa rang part_cumulee"
    assert result("sender_concentration", columns, *rows) == collect_multiset(
        [(1, 800, 1, 0.5), (2, 300, 2, 0.875), (3, 300, 2, 0.875), (4, 200, 4, 1)]
    )


def test_daily_report_backfill(result):
    rows = [
        *(payment(montant_fcfa=amount) for amount in (10, 15, 0)),
        *[payment(statut=FAILURE)] * 30,
        payment(date_heure="2024-02-30 10:00:00", montant_fcfa=None),
    ]
    columns = "jour nb_lignes_propres nb_anomalies taux_succes_pct montant_moyen_fcfa"
    assert result("daily_report_backfill", columns, *rows) == collect_multiset(
        [(START.date(), 32, 1, 6.2, 12), (None, 0, 1, None, None)]
    )


def test_pass_through_wallets(result):
    def make_outgoing_payment(wallet_id: int, seconds: int, **overrides) -> dict:
        return (
            payment(
                at=after_start(seconds=seconds),
                id_expediteur=wallet_id,
                id_beneficiaire=9,
            )
            | overrides
        )

    rows = [
        payment(),
        payment(montant_fcfa=1_001),
        make_outgoing_payment(2, 3_600, montant_fcfa=800, type_transaction=WITHDRAWAL),
        payment(id_beneficiaire=3),
        make_outgoing_payment(3, 0),
        make_outgoing_payment(3, 3_601),
        make_outgoing_payment(3, 5, id_beneficiaire=None),
    ]
    columns = "id_portefeuille nb_recus nb_transmis volume_transmis_fcfa delai_min_s"
    assert result("pass_through_wallets", columns, *rows) == collect_multiset(
        [(2, 2, 1, 1_000, 3_600)]
    )


def test_zone_label_repair(result):
    labels = [
        ("Balo", "Balo"),
        (" BALE ", "Inconnu"),
        ("Balaxy", ""),
        ("Balaxyz", "Bala"),
    ]
    rows = [
        payment(zone_expediteur=origin, zone_beneficiaire=destination)
        for origin, destination in labels
    ]
    lookup = [("Bale", None), ("Bala", "Nord")]
    columns = "libelle nb_occurrences nom_zone distance"
    assert result(
        "zone_label_repair", columns, *rows, zones_regions=lookup
    ) == collect_multiset(
        [
            ("Balo", 2, "Bala", 1),
            (" BALE ", 1, "Bale", 0),
            ("Balaxy", 1, "Bala", 2),
            ("Balaxyz", 1, None, None),
        ]
    )


def test_batch_quality_gate(result):
    batches = {START: [5] * 49 + [None], after_start(days=1): [5] * 97 + [0, -5]}
    rows = [
        payment(recu_le=arrival, montant_fcfa=amount)
        for arrival in batches
        for amount in batches[arrival]
    ]
    columns = (
        "nb_montant_absent nb_montant_zero nb_montant_negatif taux_anomalies_pct publie"
    )
    assert result("batch_quality_gate", columns, *rows) == collect_multiset(
        [(1, 0, 0, 2, True), (0, 1, 1, 2.02, False)]
    )
