"""Versioned snapshots that publish a job's outputs atomically.

Each run writes a numbered folder under its target::

    target/v000001/shop_orders/...    one folder per output
    target/v000001/_run.json          job, settings, inputs and start time
    target/v000001/_finished/         one completion record per output
    target/v000001/_manifest.json     written last; publishes the version

Readers use the latest published version, so a rerun replaces the previous outputs without
deleting files that may still be in use. A run that finds an unpublished version with the
same job, settings and inputs resumes it and skips the completed outputs. Concurrent writers
to the same target are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from galleria.functions.dates import timestamp_literal
from galleria.session import run_concurrently
from galleria.sources import scratch, storage
from galleria.sources.parts import Part, read_parts

Rows = DataFrame | Callable[[], DataFrame]

_RUN_FILE = "_run.json"
_FINISHED_MARKER = "_finished"
_MANIFEST_FILE = "_manifest.json"
_VERSION_GLOB = "v" + "[0-9]" * 6

_log = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """Raised when a job's results violate an invariant that the job guarantees."""


class Snapshot:
    """A single version of a target; ``snapshot[name]`` reads a completed table.

    Attributes:
        taken_over: Locations of outputs that this version references instead of copying.
        kept: Existing parts of shop tables, also referenced instead of copied. An output with
            the same name appends rows to them.
        by_owner: Names of the tables whose folder layout identifies each row's owner.
        counters: The last id issued for each table, where known.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_metadata: Mapping[str, Any]
    ):
        self.spark = spark
        self.folder = folder
        self.started_at = datetime.fromisoformat(run_metadata["started_at"])
        self.taken_over: dict[str, str] = dict(run_metadata.get("taken_over", {}))
        retained_parts = run_metadata.get("kept", {}).items()
        self.kept = {
            name: [Part(*part) for part in parts] for name, parts in retained_parts
        }
        self.by_owner: set[str] = set(run_metadata.get("by_owner", ()))
        self.counters: dict[str, int] = dict(run_metadata.get("counters", {}))
        self._outputs: dict[str, dict[str, Any]] = dict(run_metadata.get("outputs", {}))
        self._run = run_metadata

    def __contains__(self, name: str) -> bool:
        return name in self._outputs

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self._outputs[name]["schema"])
        return read_parts(
            partial(storage.read_table, self.spark), self.parts(name), schema
        )

    @property
    def now(self) -> Column:
        """The creation timestamp shared by all new rows of the run, preserved on resume."""
        return timestamp_literal(self.started_at)

    @property
    def locations(self) -> dict[str, str]:
        """The location of each output, including those referenced in ``taken_over``."""
        return {
            **self.taken_over,
            **{name: self.location(name) for name in list(self._outputs)},
        }

    def location(self, name: str) -> str:
        """Return the location of a completed output."""
        return f"{self.folder}/{self._outputs[name]['folder']}"

    def parts(self, name: str) -> list[Part]:
        """Return a table's parts: those retained from earlier versions, then this version's."""
        current_parts = [Part(self.locations[name])] if name in self.locations else []
        return [*self.kept.get(name, ()), *current_parts]

    def figures(self, name: str) -> dict[str, Any]:
        """Return the metrics collected while writing an output; ``rows`` is the row count."""
        return self._outputs[name]["figures"]

    def produce(self, name: str, write_fn: Callable[[str], dict[str, Any]]) -> None:
        """Call ``write_fn(location)`` and record its result, unless the output is complete."""
        if name in self:
            return
        folder = name
        if storage.exists(self.spark, f"{self.folder}/{folder}"):
            folder = f"{name}-{uuid.uuid4().hex[:8]}"
        record = {"folder": folder, **write_fn(f"{self.folder}/{folder}")}
        storage.write_record(
            self.spark, f"{self.folder}/{_FINISHED_MARKER}/{name}.json", record
        )
        self._outputs[name] = record
        _log.info("Wrote %s: %s", self.location(name), record["figures"])

    def write(
        self,
        name: str,
        rows: Rows,
        partition_by: Sequence[str] = (),
        figures: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write a table unless it is already complete, and read it back.

        Pass a callable if building the DataFrame triggers Spark jobs, so a resumed run can skip it.
        """

        def write_parquet(location: str) -> dict[str, Any]:
            df = rows if isinstance(rows, DataFrame) else rows()
            metrics = storage.write_table(df, location, partition_by, figures)
            layout = {
                "schema": df.schema.jsonValue(),
                "partition_by": list(partition_by),
            }
            return {**layout, "figures": metrics}

        self.produce(name, write_parquet)
        return self[name]

    def write_all(
        self, tables: Mapping[str, Rows], **options: Any
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        actions = [
            partial(self.write, name, rows, **options) for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *actions)))

    def require_empty(self, name: str, violations: Rows) -> None:
        """Write a check's violations and raise ``CheckFailed`` if there are any."""
        self.write(name, violations)
        if count := self.figures(name)["rows"]:
            raise CheckFailed(f"{count} findings in {self.location(name)}")

    def publish(self) -> None:
        """Write the manifest, making this version visible to readers."""
        manifest = {
            **self._run,
            "taken_over": self.taken_over,
            "outputs": self._outputs,
        }
        manifest.update(
            kept=self.kept, by_owner=sorted(self.by_owner), counters=self.counters
        )
        storage.write_record(self.spark, f"{self.folder}/{_MANIFEST_FILE}", manifest)
        _log.info("Published %s", self.folder)


@contextmanager
def publishing(
    spark: SparkSession,
    target: str | None,
    job: str,
    *inputs: str | None,
    **settings: Any,
) -> Iterator[Snapshot]:
    """Yield a new or resumed snapshot of the target, and publish it if the block succeeds.

    ``inputs`` are the locations that the job reads. None represents a DataFrame input, which
    cannot be fingerprinted, so such a run is never resumed. Without a target, outputs go to a new
    folder in the shared checkpoint directory. Intermediate tables are cleaned up on exit.
    """
    run_metadata = {
        "job": job,
        "settings": {name: repr(value) for name, value in settings.items()},
    }
    if target is None:
        target = scratch.allocate_scratch_path(spark, job)
    elif None not in inputs:
        run_metadata["inputs"] = {
            path: storage.fingerprint(spark, path) for path in inputs
        }
    snapshot = _create_snapshot(
        spark, storage.qualify_path(spark, str(target)), run_metadata
    )
    with scratch.temporary_tables(spark):
        yield snapshot
    snapshot.publish()


def _create_snapshot(
    spark: SparkSession, target: str, run_metadata: dict[str, Any]
) -> Snapshot:
    versions = storage.children(spark, target, _VERSION_GLOB)
    if versions and (
        resumable := _find_resumable_snapshot(
            spark, f"{target}/{versions[-1]}", run_metadata
        )
    ):
        return resumable
    next_version = int(versions[-1].removeprefix("v")) + 1 if versions else 1
    folder = f"{target}/v{next_version:06d}"
    run_metadata = {
        **run_metadata,
        "started_at": datetime.now(timezone.utc).isoformat(),
    }
    storage.write_record(spark, f"{folder}/{_RUN_FILE}", run_metadata)
    return Snapshot(spark, folder, run_metadata)


def _find_resumable_snapshot(
    spark: SparkSession, folder: str, run_metadata: dict[str, Any]
) -> Snapshot | None:
    """Return the snapshot in ``folder`` if it is unpublished and its run metadata matches."""
    if "inputs" not in run_metadata or storage.children(spark, folder, "_*.json") != [
        _RUN_FILE
    ]:
        return None
    stored_metadata = storage.read_json(spark, f"{folder}/{_RUN_FILE}")
    if any(stored_metadata.get(key) != value for key, value in run_metadata.items()):
        return None
    completed_outputs = {
        name.removesuffix(".json"): storage.read_json(
            spark, f"{folder}/{_FINISHED_MARKER}/{name}"
        )
        for name in storage.children(spark, f"{folder}/{_FINISHED_MARKER}", "*.json")
    }
    _log.info("Resuming %s with %d finished outputs", folder, len(completed_outputs))
    return Snapshot(spark, folder, {**stored_metadata, "outputs": completed_outputs})


def find_snapshot(spark: SparkSession, target: str) -> Snapshot | None:
    """Return the latest published snapshot, if any. ``target`` may also be a version folder."""
    target = storage.qualify_path(spark, str(target))
    versions = [
        f"{target}/{name}" for name in storage.children(spark, target, _VERSION_GLOB)
    ]
    for folder in reversed(versions or [target]):
        if storage.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
            return Snapshot(
                spark, folder, storage.read_json(spark, f"{folder}/{_MANIFEST_FILE}")
            )
    return None


def open_snapshot(spark: SparkSession, target: str) -> Snapshot:
    """Like ``find_snapshot``, but raise ``FileNotFoundError`` if nothing was published."""
    snapshot = find_snapshot(spark, target)
    if snapshot is None:
        raise FileNotFoundError(f"Nothing was published in {target}")
    return snapshot


def is_target(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is a job's target or one of its versions, published or not."""
    return bool(storage.children(spark, folder, f"{{{_VERSION_GLOB},{_RUN_FILE}}}"))
