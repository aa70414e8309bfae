"""Transfer records from any source to any sink, both selected by name in a configuration.

A configuration is plain data, such as this JSON:

    {"source": {"name": "log", "path": "s3a://lake/log", "topics": ["profiles"], "by_delivery_key": true},
     "sink": {"name": "append_table", "path": "s3a://lake/profiles"},
     "state": "s3a://lake/state/profiles"}

Every key other than `name` is an option of that source or sink; see the `sources` and `sinks` modules.

With a `state` directory, each run resumes from the last checkpoint. A run stages its records there, writes
them to the sink, and saves its position last; if it is interrupted, the next run completes it from the
staged records. `on_mismatch` controls what happens if the state belongs to a different source: fail
(`fail_closed`, the default), start from the beginning (`reset`) or resume anyway (`allow`).
"""

import inspect
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from sluiceway.errors import ConfigurationError, require_one_of
from sluiceway.execution import observe_metrics, scratch_table, run_concurrently
from sluiceway.sinks.table import Batch, Table
from sluiceway.sources.checkpoints import Checkpoint
from sluiceway.transfer.sinks import KEYED_SINKS, SINKS, last_records
from sluiceway.transfer.sources import SOURCES, Source


@dataclass(frozen=True)
class _Snapshot:
    """Source records read once per run and shared across sinks, with a callback to save the checkpoint."""

    records: DataFrame
    counts: dict
    decision: str = "fresh"
    batch: Batch | None = None
    save: Callable[[], None] = lambda: None

    @property
    def with_keys(self) -> DataFrame:
        return self.records.where(col("record_key").isNotNull())


def _bind_options(
    role: str, registry: Mapping[str, Callable], config: Mapping, positional: int
) -> Callable:
    options = dict(config.get(role) or {})
    name = options.pop("name", None)
    require_one_of(role, name, registry)
    try:
        inspect.signature(registry[name]).bind(*[None] * positional, **options)
    except TypeError as exc:
        raise ConfigurationError(f"{role} {name}: {exc}") from None
    return partial(registry[name], **options)


def build_source(spark: SparkSession, config: Mapping) -> Source:
    """Build the source specified in the configuration."""
    return _bind_options("source", SOURCES, config, positional=1)(spark)


def _build_reader(
    spark: SparkSession, config: Mapping, exit_stack: ExitStack
) -> Callable[[], _Snapshot]:
    """Validate the configured source and state, and return a function that reads the source.

    Without a state directory, records are held in a scratch table until `exit_stack` is closed.
    """
    for setting in config:
        require_one_of("setting", setting, ("source", "sink", "state", "on_mismatch"))
    source = build_source(spark, config)
    counts = {"consumed": count("*"), "errored": count_if(col("record_key").isNull())}

    def read_all() -> _Snapshot:
        records, observation = observe_metrics(source.read(None), **counts)
        return _Snapshot(
            exit_stack.enter_context(scratch_table(records, "records")), observation.get
        )

    if "state" not in config:
        return read_all
    policy = config.get("on_mismatch", "fail_closed")
    checkpoint = Checkpoint(
        spark, f"{config['state']}/checkpoint", source.identity(), policy
    )
    start = checkpoint.load() or {}
    batch = checkpoint.next_batch()
    staging = Table(
        spark, f"{config['state']}/records/{batch.number}-{checkpoint.fingerprint}"
    )

    def read_incremental() -> _Snapshot:
        if not staging.written(batch):
            staged = staging.stage(*observe_metrics(source.read(start), **counts))
            staging.publish(
                staged.noting(
                    {"position": source.position(staging.read_staged(staged), start)}
                ),
                batch,
            )
        metadata = staging.written(batch)
        save = partial(checkpoint.save, metadata["position"])
        return _Snapshot(
            staging.read(),
            {name: metadata[name] for name in counts},
            checkpoint.decision(),
            batch,
            save,
        )

    return read_incremental


def transfer(spark: SparkSession, *configs: Mapping) -> DataFrame:
    """Run the configured transfers concurrently and return one summary row for each.

    All configurations and their states are validated before any records are read. Records without a key are counted
    as errors and skipped. `stored` is the sink's row count after the write; `decision` comes from `Checkpoint`.
    """

    def get_reader_key(config: Mapping) -> str:
        return repr({name: value for name, value in config.items() if name != "sink"})

    sinks = [_bind_options("sink", SINKS, config, positional=2) for config in configs]
    exit_stack = ExitStack()
    readers = {
        get_reader_key(config): _build_reader(spark, config, exit_stack)
        for config in configs
    }
    readers_to_dedup = sorted(
        {
            get_reader_key(config)
            for config in configs
            if config["sink"]["name"] in KEYED_SINKS
        }
    )

    def stage_latest(reader_key: str) -> DataFrame:
        return exit_stack.enter_context(
            scratch_table(last_records(snapshots[reader_key].with_keys), "last_records")
        )

    def write_sink(config: Mapping, sink: Callable) -> dict:
        snapshot = snapshots[get_reader_key(config)]
        records = (
            latest[get_reader_key(config)]
            if config["sink"]["name"] in KEYED_SINKS
            else snapshot.with_keys
        )
        written, stored = sink(records, snapshot.batch)
        names = {
            "source_name": config["source"]["name"],
            "sink_name": config["sink"]["name"],
        }
        counts = {**snapshot.counts, "written": written, "stored": stored.count()}
        return {**names, **counts, "decision": snapshot.decision}

    with exit_stack:
        snapshots = dict(
            zip(readers, run_concurrently(spark, *readers.values()), strict=True)
        )
        latest = dict(
            zip(
                readers_to_dedup,
                run_concurrently(
                    spark, *[partial(stage_latest, key) for key in readers_to_dedup]
                ),
                strict=True,
            )
        )
        summaries = run_concurrently(
            spark,
            *[partial(write_sink, *pair) for pair in zip(configs, sinks, strict=True)],
        )
    for snapshot in snapshots.values():
        snapshot.save()
    return spark.createDataFrame(pa.Table.from_pylist(summaries))
