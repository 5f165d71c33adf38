"""Log of stage attempts, used to resume interrupted runs and analyse failures."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.joins import last_per_key
from ledgerspark.runtime import create_small_df
from ledgerspark.schemas import COUNTED_STAGE_LOG
from ledgerspark.sources.files import Folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """The number of rows a job read, wrote and rejected."""

    rows_in: int = 0
    rows_out: int = 0
    rows_rejected: int = 0


@dataclass
class StageAttempt:
    """Log entry for one attempt. The stage sets the row counts and may set a custom outcome."""

    run_id: int
    stage_no: int
    stage_name: str
    try_no: int
    started_at: str
    outcome: str = "running"
    ended_at: str | None = None
    error_text: str | None = None
    rows_in: int | None = None
    rows_out: int | None = None
    rows_rejected: int | None = None

    def note(self, counts: RowCounts) -> None:
        self.rows_in, self.rows_out, self.rows_rejected = astuple(counts)


class StageLog:
    """Writes a JSON file at the start and end of each attempt, so a killed attempt stays visible as 'running'."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def next_run_id(self) -> int:
        return 1 + max(map(int, Folder(self._spark, self._path).names()), default=0)

    def last_try(self, run_id: int, stage_no: int) -> StageAttempt | None:
        run_folder = self._run(run_id)
        file_names = [
            name for name in run_folder.names() if name.startswith(f"{stage_no:03d}-")
        ]
        return (
            StageAttempt(**json.loads(run_folder.read(file_names[-1])))
            if file_names
            else None
        )

    @contextmanager
    def attempt(
        self, run_id: int, stage_no: int, stage_name: str
    ) -> Iterator[StageAttempt]:
        """Log the enclosed block as the stage's next attempt."""
        previous = self.last_try(run_id, stage_no)
        entry = StageAttempt(
            run_id,
            stage_no,
            stage_name,
            previous.try_no + 1 if previous else 1,
            _utc_now_iso(),
        )
        self._record(entry, "begin")
        try:
            yield entry
        except Exception as error:
            entry.outcome, entry.error_text = (
                "failed",
                f"{type(error).__name__}: {error}",
            )
            self._finish(entry)
            raise
        if entry.outcome == "running":
            entry.outcome = "success"
        self._finish(entry)

    def read(self) -> DataFrame:
        """Return one row per stage attempt across all runs."""
        if not Folder(self._spark, self._path).names():
            return create_small_df(self._spark, [], COUNTED_STAGE_LOG)
        entries_df = self._spark.read.json(
            self._path, COUNTED_STAGE_LOG, recursiveFileLookup=True
        )
        attempts_df = last_per_key(
            entries_df, ["run_id", "stage_no", "try_no"], ["ended_at"]
        )
        return attempts_df.select(*COUNTED_STAGE_LOG.names)

    def _finish(self, entry: StageAttempt) -> None:
        entry.ended_at = _utc_now_iso()
        self._record(entry, "end")

    def _record(self, entry: StageAttempt, event: str) -> None:
        line = json.dumps(asdict(entry))
        logger.info(line)
        file_name = f"{entry.stage_no:03d}-{entry.try_no:06d}-{event}.json"
        self._run(entry.run_id).publish(file_name, line.encode())

    def _run(self, run_id: int) -> Folder:
        return Folder(self._spark, f"{self._path}/{run_id}")


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
