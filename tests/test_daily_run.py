"""Tests for the daily run's outputs and failure recovery."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from cauriflow.errors import (
    ConcurrentRunError,
    DataError,
    RetriesExhaustedError,
    SettingError,
)
from cauriflow.plans.daily_run import DailyRun
from cauriflow.plans.journal import RunJournal
from cauriflow.plans.loading import load_clean_stage
from cauriflow.sources.files import VersionedDocument
from cauriflow.sources.warehouse import Warehouse, connect, create_catalog_database
from tests.rows import collect_multiset, payment, raw_table

CLEAN_IDS = [("T1",), ("T1",), ("T1",), ("T2",), (None,)]
NEXT_DAY = datetime(2024, 2, 2, 6)


def lose_connection() -> None:
    raise ConnectionError


@dataclass
class FaultInjectingWarehouse:
    """Warehouse proxy that calls `event` right after the method named by `step` returns."""

    warehouse: Warehouse
    step: str
    event: Callable[[], None] = lose_connection

    def __getattr__(self, name: str):
        def wrapper(*args):
            result = getattr(self.warehouse, name)(*args)
            if name == self.step:
                self.event()
            return result

        return wrapper


def run_with_failure(spark, daily: DailyRun, step: str) -> None:
    with pytest.raises(ConnectionError):
        replace(daily, warehouse=FaultInjectingWarehouse(daily.warehouse, step)).run(
            spark
        )


@pytest.fixture
def daily(spark, tmp_path) -> DailyRun:
    rows = [payment(txn_id) for (txn_id,) in CLEAN_IDS] + [
        payment("T3", montant_fcfa=0)
    ]
    raw_table(spark, *rows).write.parquet(str(tmp_path / "source"))
    return DailyRun(
        source=str(tmp_path / "source"),
        source_format="parquet",
        stages=str(tmp_path / "stages"),
        report=str(tmp_path / "report.json"),
        warehouse=connect(
            spark, create_catalog_database(spark, str(tmp_path / "warehouse"))
        ),
        run_time=datetime(2024, 2, 1, 6),
    )


def loaded_ids(daily: DailyRun):
    return collect_multiset(daily.warehouse.read(daily.table), "id_transaction")


def test_same_day_rerun_is_idempotent_and_next_day_appends(spark, daily):
    metrics = daily.run(spark)
    assert (metrics["nb_lignes_brutes"], metrics["nb_lignes_chargees"]) == (6, 5)
    assert not metrics["deja_termine"] and daily.run(spark) == metrics | {
        "deja_termine": True
    }
    assert loaded_ids(daily) == collect_multiset(CLEAN_IDS)
    replace(daily, run_time=NEXT_DAY).run(spark)
    assert loaded_ids(daily) == collect_multiset(CLEAN_IDS * 2)
    stage_dirs = {file.parent for file in Path(daily.stages).rglob("*.parquet")}
    assert stage_dirs == {Path(daily.stages, "raw"), Path(daily.stages, "clean")}


def test_new_input_after_completed_run_requires_new_run_name(spark, daily):
    daily.run(spark)
    raw_table(spark, payment("T9")).write.mode("overwrite").parquet(daily.source)
    with pytest.raises(DataError, match="name a new run"):
        daily.run(spark)
    replace(daily, name="20240201-evening").run(spark)
    assert loaded_ids(daily) == collect_multiset([*CLEAN_IDS, ("T9",)])
    with pytest.raises(SettingError):
        replace(daily, name="../elsewhere")


def test_failed_run_resumes_from_its_own_stages_after_newer_run(spark, daily):
    run_with_failure(spark, daily, "has")
    raw_table(spark, payment("T9")).write.mode("overwrite").parquet(daily.source)
    replace(daily, run_time=NEXT_DAY).run(spark)
    assert daily.run(spark)["nb_lignes_brutes"] == 6
    assert loaded_ids(daily) == collect_multiset([*CLEAN_IDS, ("T9",)])
    assert spark.read.parquet(f"{daily.stages}/clean").count() == 1


@pytest.mark.parametrize("last_step", ["has", "prepare", "commit"])
def test_restart_completes_interrupted_load(spark, daily, last_step):
    run_with_failure(spark, daily, last_step)
    assert not Path(daily.report).exists()

    daily.run(spark)
    assert loaded_ids(daily) == collect_multiset(CLEAN_IDS)
    assert [step["attempts"] for step in daily.journal(spark).steps().values()] == [
        1,
        1,
        2,
        1,
    ]
    assert Path(daily.report).exists()


def test_step_fails_permanently_after_three_retries(spark, daily):
    for _ in range(4):
        run_with_failure(spark, daily, "has")
    with pytest.raises(RetriesExhaustedError):
        daily.run(spark)


def test_rejects_concurrent_run(spark, daily):
    with daily.journal(spark), pytest.raises(ConcurrentRunError):
        replace(daily, run_time=NEXT_DAY).run(spark)


def test_rejects_concurrent_run_when_load_exceeds_lease_duration(spark, daily):
    def assert_delayed_run_is_rejected() -> None:
        time.sleep(3)
        with pytest.raises(ConcurrentRunError):
            daily.run(spark)

    slow_warehouse = FaultInjectingWarehouse(
        daily.warehouse, "prepare", assert_delayed_run_is_rejected
    )
    replace(daily, warehouse=slow_warehouse, lease=timedelta(seconds=2)).run(spark)
    assert loaded_ids(daily) == collect_multiset(CLEAN_IDS)


def test_lease_takeover_during_load_does_not_duplicate_rows(spark, daily):
    stalled_warehouse = FaultInjectingWarehouse(
        daily.warehouse, "prepare", lambda: daily.run(spark)
    )
    with pytest.raises(ConcurrentRunError):
        replace(daily, warehouse=stalled_warehouse, lease=timedelta(0)).run(spark)
    assert loaded_ids(daily) == collect_multiset(CLEAN_IDS)


def test_step_is_cancelled_when_lease_renewal_fails(spark, tmp_path):
    def steal_lease_and_run_long_job() -> dict:
        lease = VersionedDocument(spark, f"{tmp_path}/lease")
        lease.write({}, after=lease.read()[0])
        return {
            "rows": spark.range(10**11, numPartitions=1).where("hash(id) = 0").count()
        }

    journal = RunJournal(spark, str(tmp_path), "1", timedelta(seconds=4))
    start_time = time.time()
    with pytest.raises(ConcurrentRunError), journal:
        journal.run_step("first", steal_lease_and_run_long_job)
    assert time.time() - start_time < 60 and not journal.step("first")["finished"]


def test_run_with_expired_lease_cannot_continue_after_takeover(spark, tmp_path):
    stalled = RunJournal(spark, str(tmp_path), "1", lease=timedelta(0))
    with pytest.raises(ConcurrentRunError), stalled:
        with RunJournal(spark, str(tmp_path), "1") as successor:
            successor.run_step("first", dict)
        stalled.run_step("second", dict)
    assert list(successor.steps()) == ["first"]


def test_rejects_empty_warehouse_address_before_any_io(spark, daily):
    with pytest.raises(SettingError):
        replace(daily, warehouse="").run(spark)
    assert not Path(daily.stages).exists()
    with pytest.raises(SettingError):
        load_clean_stage(spark, "no such stage", "")
