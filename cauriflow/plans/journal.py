"""Persist the state of a run's steps so that it can resume after a restart.

Starting and retrying runs is the scheduler's responsibility. The journal only makes retries safe:
it skips finished steps, counts attempts and prevents concurrent runs.
"""

import threading
import time
import uuid
from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from cauriflow.errors import ConcurrentRunError, RetriesExhaustedError
from cauriflow.sources.files import VersionedDocument

MAX_RETRIES = 3
DEFAULT_LEASE = timedelta(minutes=15)

_RENEWALS_PER_LEASE = 4


class RunJournal:
    """Step state for one run. Entering the context acquires the lease shared by runs in `folder`.

    A background thread renews the lease, however long a step takes. It expires if the run is
    killed, so `lease` is the longest a restart may have to wait. If a renewal fails, the run's
    Spark jobs are cancelled and no further state is recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_id: str,
        lease: timedelta = DEFAULT_LEASE,
    ):
        self._context = spark.sparkContext
        self._run_id = run_id
        self._job_tag = f"run-{uuid.uuid4().hex}"
        self._lease_seconds = lease.total_seconds()
        self._lease = VersionedDocument(spark, f"{folder}/lease")
        self._lease_revision = 0
        self._lease_lock = threading.Lock()
        self._lease_failure: Exception | None = None
        self._ended = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._steps = VersionedDocument(spark, f"{folder}/runs/{run_id}")

    def __enter__(self) -> "RunJournal":
        self._lease_revision, holder = self._lease.read()
        if holder.get("until", 0) > time.time():
            raise ConcurrentRunError(f"run {holder['run_id']} is still active")
        self._hold_lease(self._lease_seconds)
        self._context.addJobTag(self._job_tag)
        self._renewer.start()
        return self

    def __exit__(self, *failure) -> None:
        self._ended.set()
        self._renewer.join()
        self._context.removeJobTag(self._job_tag)
        self._hold_lease(0)

    def _hold_lease(self, seconds: float) -> None:
        with self._lease_lock:
            if self._lease_failure is None:
                holder = {
                    "run_id": self._run_id,
                    "until": seconds and time.time() + seconds,
                }
                try:
                    self._lease_revision = self._lease.write(
                        holder, after=self._lease_revision
                    )
                    return
                except Exception as exc:
                    self._lease_failure = exc
            raise ConcurrentRunError(
                f"run {self._run_id} lost its lease"
            ) from self._lease_failure

    def _keep_renewing(self) -> None:
        while not self._ended.wait(self._lease_seconds / _RENEWALS_PER_LEASE or None):
            try:
                self._hold_lease(self._lease_seconds)
            except ConcurrentRunError:
                self._context.cancelJobsWithTag(self._job_tag)

    def steps(self) -> dict[str, dict[str, Any]]:
        """Return the state of each started step: `attempts`, `finished` and any other metadata."""
        return self._steps.read()[1]

    def step(self, name: str) -> dict[str, Any]:
        return self.steps().get(name, {"attempts": 0, "finished": False})

    def note(self, name: str, **metadata: Any) -> None:
        """Merge `metadata` into a step's state, provided that this run still holds the lease."""
        revision, steps = self._steps.read()
        self._hold_lease(self._lease_seconds)
        self._steps.write(
            steps | {name: steps.get(name, {}) | metadata}, after=revision
        )

    def run_step(
        self, name: str, step_fn: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Call `step_fn` and record its metrics, unless the step has already finished."""
        step = self.step(name)
        if step["finished"]:
            return step["metrics"]
        if step["attempts"] > MAX_RETRIES:
            raise RetriesExhaustedError(
                f"step {name} has failed {step['attempts']} times"
            )
        self.note(name, attempts=step["attempts"] + 1, finished=False)
        metrics = step_fn()
        self.note(name, metrics=metrics, finished=True)
        return metrics
