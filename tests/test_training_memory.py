"""Tests for a task's memory usage while training on a shard."""

import numpy as np
import pyarrow as pa

from ledgerspark.learning.examples import LabelCounts, ShardExamples
from ledgerspark.learning.training import BASELINE_NETWORK, Trial, _TrialTrainer
from ledgerspark.schemas import VECTOR_SIZE
from tests.support.memory import measure_peak_bytes


def test_epoch_keeps_single_copy_of_shard_in_memory():
    num_rows = 20_000
    labels = ["a", "b"]
    rng = np.random.default_rng(0)
    inputs = rng.random((num_rows, VECTOR_SIZE), np.float32)
    order = rng.permutation(num_rows)
    metadata = {
        "label": labels * (num_rows // 2),
        "part": np.arange(num_rows) % 10 // 9,
        "count": np.ones(num_rows),
        "order": order,
    }
    shard = pa.table({"features": [row.tobytes() for row in inputs], **metadata})
    epoch = _TrialTrainer(
        Trial(BASELINE_NETWORK), LabelCounts(labels, np.ones((2, 2), int))
    ).epoch

    def run_epoch():
        examples = ShardExamples.of(shard, labels)
        epoch.report(examples)
        list(epoch.network.probability_blocks(examples.inputs))

    assert measure_peak_bytes(run_epoch) < 1.5 * inputs.nbytes
    assert np.array_equal(ShardExamples.of(shard, labels).inputs[order], inputs)
