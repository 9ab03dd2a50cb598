"""Tests for the pseudonymised export. All secrets here are dummy values."""

import hashlib
import hmac

import pytest

from cauriflow.errors import SettingError
from cauriflow.plans.pseudonyms import SHARED_COLUMNS, export_pseudonymised
from tests.rows import collect_multiset, payment, raw_table

TOKEN_COLUMNS = ("jeton_expediteur", "jeton_beneficiaire", "jeton_agent")


def expected_token(kind: str, identifier: object, secret: str) -> str:
    key = hashlib.sha256(f"{kind}:{secret}".encode()).digest()
    hex_digest = hmac.new(key, str(identifier).encode(), "sha256").hexdigest()
    return hex_digest.translate(str.maketrans("0123456789", "ghijklmnop"))


@pytest.mark.parametrize("secret", ["made-up one", "made-up two"])
def test_tokens_are_hmacs_that_never_contain_raw_id(spark, tmp_path, secret):
    rows = [
        payment(id_agent="a"),
        payment(id_expediteur=2, id_beneficiaire=None, id_agent=""),
    ]
    raw_table(spark, *rows, payment(montant_fcfa=0)).write.parquet(f"{tmp_path}/raw")
    export_df = export_pseudonymised(
        spark, f"{tmp_path}/raw", f"{tmp_path}/export", secret
    )
    wallet1_token, wallet2_token = (
        expected_token("wallet", wallet, secret) for wallet in (1, 2)
    )
    agent_token = expected_token("agent", "a", secret)
    assert export_df.columns == [*SHARED_COLUMNS, *TOKEN_COLUMNS] and "a" in agent_token
    assert collect_multiset(export_df, *TOKEN_COLUMNS) == collect_multiset(
        [
            (wallet1_token, wallet2_token, agent_token.upper()),
            (wallet2_token, None, None),
        ]
    )
    assert not any(
        b"made-up" in file.read_bytes() for file in (tmp_path / "export").iterdir()
    )


def test_blank_secret_is_rejected_before_reading_input(spark, tmp_path):
    with pytest.raises(SettingError):
        export_pseudonymised(spark, f"{tmp_path}/absent", f"{tmp_path}/export", " ")
