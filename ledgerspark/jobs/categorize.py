"""Resumable end-to-end pipeline: load, insert, embed, check training data, train, score and publish."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from ledgerspark.embedding.embedder import Embedder
from ledgerspark.embedding.service import EmbeddingService
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.jobs.embedding import EmbeddingAttempt, embed_pending
from ledgerspark.jobs.inserting import insert_staged
from ledgerspark.jobs.loading import load_folder, wait_for_files
from ledgerspark.jobs.modelling import check_gate, score_stored, train_model
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.operators.backlog import MIN_TRAINING_ROWS
from ledgerspark.sources.stage_log import RowCounts, StageAttempt
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import UpdateResult

STAGES = (
    "create_namespace",
    "wait_for_file",
    "create_tables",
    "load_staging",
    "insert_new",
    "embed",
    "gate",
    "train",
    "score_merge",
    "publish_view",
)

# A session without a metastore starts with an empty catalog, so these stages rerun after every restart.
_CATALOG_STAGES = ("create_namespace", "create_tables", "publish_view")


class TrainingDataError(RuntimeError):
    """Raised when a run requires a model but has too few labelled vectors to train one."""


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run.

    `run_time` is the timestamp for new rows, and its UTC date replaces unparseable dates. With
    `strict_loads`, an invalid row causes its whole load to be rejected instead of being quarantined.
    With `require_model`, a failed training data check (the `gate` stage) fails the run; otherwise
    training and scoring are skipped and the view is still published.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    wait_seconds: float = 0.0
    strict_loads: bool = False
    embedder: Embedder | EmbeddingService = trigram_vectors
    embedding_writes: int = 1
    min_training_rows: int = MIN_TRAINING_ROWS
    require_model: bool = False
    network: NetworkSettings = NetworkSettings()
    rescore: bool = False
    retries: int = 1


@dataclass(frozen=True)
class RunReport:
    """Outcome of a `categorize` call. `scoring` is the prediction merge result, if the call ran that stage."""

    run_id: int
    finished: bool
    scoring: UpdateResult | None


def categorize(
    store: Store,
    landing_dir: str | None = None,
    settings: RunSettings | None = None,
    run_id: int | None = None,
    should_stop: Callable[[str], bool] = lambda stage: False,
    last_stage: str = STAGES[-1],
) -> RunReport:
    """Run the stages in order, logging every attempt. A failing stage raises once its retries are exhausted.

    Without `landing_dir`, the run starts from the data already staged. To resume a stopped or failed run,
    pass its `run_id`: completed stages are skipped based solely on the stage log. `should_stop` is called
    with the stage name after each stage and between writes in the embedding stage. The run also stops
    after `last_stage` and can be resumed from there.
    """
    run = _PipelineRun(
        store,
        landing_dir,
        settings or RunSettings(),
        run_id or store.log.next_run_id(),
        should_stop,
    )
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        if run.succeeded(stage) and stage not in _CATALOG_STAGES:
            continue
        if run.attempt(stage).outcome == "stopped" or should_stop(stage):
            break
    return RunReport(run.run_id, stage == STAGES[-1], run.scoring)


@dataclass
class _PipelineRun:
    """State of a single run, with one method per stage in `STAGES`."""

    store: Store
    landing: str | None
    settings: RunSettings
    run_id: int
    should_stop: Callable[[str], bool]
    scoring: UpdateResult | None = None

    def succeeded(self, stage: str) -> bool:
        last_attempt = self.store.log.last_try(self.run_id, STAGES.index(stage) + 1)
        return last_attempt is not None and last_attempt.outcome == "success"

    def attempt(self, stage: str, failures: int = 0) -> StageAttempt:
        try:
            with self.store.log.attempt(
                self.run_id, STAGES.index(stage) + 1, stage
            ) as entry:
                getattr(self, stage)(entry)
            return entry
        except Exception:
            if failures >= self.settings.retries:
                raise
        return self.attempt(stage, failures + 1)

    def create_namespace(self, entry: StageAttempt) -> None:
        self.store.create_namespace()

    def wait_for_file(self, entry: StageAttempt) -> None:
        if self.landing and self.settings.wait_seconds:
            wait_for_files(self.store.spark, self.landing, self.settings.wait_seconds)

    def create_tables(self, entry: StageAttempt) -> None:
        self.store.create_tables()

    def load_staging(self, entry: StageAttempt) -> None:
        entry.note(
            load_folder(self.store, self.landing, self.settings.run_time)
            if self.landing
            else RowCounts()
        )

    def insert_new(self, entry: StageAttempt) -> None:
        entry.note(
            insert_staged(
                self.store, self.settings.run_time, self.settings.strict_loads
            )
        )

    def embed(self, entry: StageAttempt) -> None:
        def should_stop() -> bool:
            if self.should_stop("embed"):
                entry.outcome = "stopped"
            return entry.outcome == "stopped"

        attempt = EmbeddingAttempt(
            self.run_id, entry.try_no, self.settings.embedding_writes, should_stop
        )
        update = embed_pending(self.store, self.settings.embedder, attempt)
        entry.note(RowCounts(update.changed_rows, update.changed_rows))

    def gate(self, entry: StageAttempt) -> None:
        gate = check_gate(
            self.store.transactions.read(), self.settings.min_training_rows
        )
        entry.note(RowCounts(gate.rows, gate.rows if gate.passed else 0))
        if not gate.passed:
            if self.settings.require_model:
                raise TrainingDataError(str(gate))
            entry.outcome, entry.error_text = "closed", str(gate)

    def train(self, entry: StageAttempt) -> None:
        if self.succeeded("gate"):
            row_count = train_model(self.store, self.settings.network)
            entry.note(RowCounts(row_count, row_count))
        else:
            entry.outcome = "skipped"

    def score_merge(self, entry: StageAttempt) -> None:
        model_id = self.store.models.model_id() if self.succeeded("train") else 0
        self.scoring = score_stored(self.store, self.settings.rescore, model_id)
        entry.note(RowCounts(self.scoring.changed_rows, self.scoring.changed_rows))
        if not model_id:
            entry.outcome = "skipped"

    def publish_view(self, entry: StageAttempt) -> None:
        self.store.publish_view()
