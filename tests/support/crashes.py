"""Helpers for testing restarts and crash recovery of streaming jobs."""

import time
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from millrace.streaming.runs import DRAIN
from tests.support.builders import add_parquet_file


def wait_until(condition, timeout_seconds: float = 90) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


def remove_last_commit(checkpoint: str | Path) -> None:
    """Delete a checkpoint's latest commit file to simulate a crash just before that batch was committed."""
    commits_dir = Path(checkpoint) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def _split_into_thirds(table: pa.Table, in_offset_order: bool) -> list[pa.Table]:
    if not in_offset_order:
        return [
            table.take(indices)
            for indices in np.array_split(
                np.random.default_rng(1).permutation(len(table)), 3
            )
        ]
    offsets = (
        table.select(["msg_partition", "msg_offset"])
        .to_pandas()
        .groupby("msg_partition")
        .msg_offset
    )
    batch_ids = ((offsets.rank() - 1) * 3 // offsets.transform("size")).to_numpy()
    return [table.filter(batch_ids == batch_id) for batch_id in range(3)]


def run_with_crash(
    start_query: Callable,
    table_path: str,
    work_dir: Path,
    output_param: str = "output",
    in_offset_order: bool = False,
) -> str:
    """Run a job on three batches (shuffled by default), with a crash after the first and a final idle restart."""
    first_batch, *remaining_batches = _split_into_thirds(
        pq.read_table(table_path), in_offset_order
    )
    source = work_dir / "source.parquet"
    output = str(work_dir / "output")
    checkpoint = str(work_dir / "checkpoint")

    def run() -> int:
        """Process all available input and return the total number of batches committed across runs."""
        query = start_query(
            str(source),
            checkpoint=checkpoint,
            trigger=DRAIN,
            batch_size=1,
            **{output_param: output},
        )
        query.awaitTermination()
        return len(list(Path(checkpoint).glob("commits/[0-9]*")))

    add_parquet_file(source, first_batch)
    assert run() == 1
    remove_last_commit(checkpoint)
    for batch in remaining_batches:
        add_parquet_file(source, batch)
    assert run() == 3, "each file is a batch of its own"
    assert run() == 3, "a run without new input adds no batch"
    return output
