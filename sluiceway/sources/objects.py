"""Load JSON Lines, CSV and Parquet objects under a key prefix into tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sluiceway.errors import (
    CheckpointError,
    ConfigurationError,
    RecordFailure,
    WriteRefused,
    require_one_of,
)
from sluiceway.execution import (
    materialize,
    new_scratch_path,
    observe_metrics,
    run_concurrently,
)
from sluiceway.functions.columns import record, with_computed
from sluiceway.functions.delimited import csv_cells, csv_records
from sluiceway.functions.text import null_if_empty, parse_strict_integer
from sluiceway.operators.keyed import union_by_name
from sluiceway.operators.mapping import (
    RECORD_POLICIES,
    column_mapper,
    failure,
    json_mapper,
    missing_field_error,
)
from sluiceway.operators.ordering import number_rows
from sluiceway.session import prepare
from sluiceway.sinks.table import Table
from sluiceway.sources.bucket import Bucket
from sluiceway.sources.checkpoints import Checkpoint, SourceIdentity
from sluiceway.sources.csv_pieces import PIECE_BYTES, is_splittable, split_csv_objects
from sluiceway.sources.tables import UNLIMITED_FILE_AGE

OBJECT_FORMATS = ("jsonl", "csv", "parquet")


def _is_filled() -> Column:
    return btrim("value", lit(" \t\r")) != ""


@dataclass(frozen=True)
class ObjectSource:
    """A source that reads the objects under `prefix` using the schema in `fields` (name to SQL type).

    A record missing a `required` field is invalid. CSV column names come from each object's header
    unless `field_names` is given. CSV objects larger than `piece_bytes` are split across tasks.
    """

    bucket: Bucket
    prefix: str
    file_format: str
    fields: Mapping[str, str]
    required: Sequence[str] = ()
    delimiter: str = ","
    encoding: str = "UTF-8"
    field_names: Sequence[str] | None = None
    piece_bytes: int = PIECE_BYTES

    def __post_init__(self) -> None:
        require_one_of("file format", self.file_format, OBJECT_FORMATS)
        if len(self.delimiter) != 1:
            raise ConfigurationError("a delimiter is a single character")

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.fields.items()
        )

    def identity(self) -> SourceIdentity:
        return SourceIdentity(
            "objects",
            self.bucket.folder,
            {"prefix": self.prefix, "format": self.file_format},
        )

    def checkpoint(self, location: str, on_mismatch: str = "fail_closed") -> Checkpoint:
        """Return the checkpoint for this prefix and format. Its position is the last completed `object_key`."""
        return Checkpoint(self.bucket.spark, location, self.identity(), on_mismatch)

    def records(self, start_after: str | None = None) -> DataFrame:
        """Return each record's `object_key`, `payload` and `error`. Only objects after `start_after` are opened."""
        return self._judged(self._raw_records(start_after))

    def numbered_lines(self, start_after: str | None = None) -> DataFrame:
        """Return `object_key`, `line_no` and `value` for non-blank lines. `line_no` is 1-based and counts blanks."""
        scanned_df = self._scan(
            self.bucket.spark.read.format("text").option("lineSep", "\n"), start_after
        )
        sort_key = record(
            split="_metadata.file_block_start", row=monotonically_increasing_id()
        )
        lines_df = materialize(
            scanned_df.select("object_key", sort_key.alias("_line"), "value")
        )
        return (
            number_rows(lines_df, ["object_key"], ["_line"], "line_no")
            .where(_is_filled())
            .drop("_line")
        )

    def stream_lines(self) -> DataFrame:
        """Stream raw lines from JSON Lines objects as they arrive, regardless of file age; see `decode_lines`."""
        if self.file_format != "jsonl":
            raise ConfigurationError(
                "only JSON-lines objects can be followed as a stream"
            )
        reader = self.bucket.spark.readStream.schema("value string").options(
            lineSep="\n", maxFileAge=UNLIMITED_FILE_AGE
        )
        lines_df = reader.option("recursiveFileLookup", "true").text(
            f"{self.bucket.folder_of(self.prefix)}/*"
        )
        metadata_cols = {
            "object_key": self.bucket.scanned_key(),
            "split_start": col("_metadata.file_block_start"),
        }
        return lines_df.withColumns(metadata_cols).where(self._is_due(None))

    def decode_lines(self, lines_df: DataFrame) -> DataFrame:
        """Parse the non-blank lines in the `value` column as JSON."""
        non_blank_df = lines_df.where(_is_filled()).withColumn(
            "value", self._decoded("value")
        )
        return json_mapper("value", self.fields, required=self.required)(non_blank_df)

    def load(
        self,
        target: Table,
        *,
        on_error: str = "fail_closed",
        checkpoint: Checkpoint | None = None,
    ) -> tuple[DataFrame, dict]:
        """Append valid records from the objects after the checkpoint, then advance the checkpoint.

        Returns per-object stats (`good_rows`, `bad_rows` and `readable`) and overall metrics. Under
        `fail_closed`, only the objects before the first failed one are loaded and `RecordFailure`
        is raised. The next run resumes from the start of the failed object.
        """
        require_one_of("policy", on_error, RECORD_POLICIES)
        start_after = self._saved_key(checkpoint)
        raw_df = self._raw_records(start_after)
        decoded_df, observation = observe_metrics(
            self._judged(raw_df), rows_dropped=count("error")
        )
        valid_df = decoded_df.where(col("error").isNull()).select(
            "object_key", "payload.*"
        )
        staged, listing_df = run_concurrently(
            target.spark,
            lambda: target.stage(valid_df, observation),
            lambda: self._listed(start_after),
        )

        # Decode and write records only once. If any are invalid, count the raw records to find the affected objects.
        valid_df, dropped_count = (
            target.read_staged(staged),
            staged.figures["rows_dropped"],
        )
        objects_df, error_metrics = self._tallied(
            listing_df, raw_df if dropped_count else valid_df, valid_df
        )
        if error_metrics["bad_rows"] != dropped_count:
            raise WriteRefused(
                f"an object under {self.prefix} changed while it was read"
            )
        if error_metrics["unreadable"]:
            self.bucket.confirm_unreadable(
                objects_df.where(~col("readable")), StructType.fromDDL(self.schema)
            )

        stop_key = error_metrics["first_faulty"] if on_error == "fail_closed" else None
        is_completed = lit(True) if stop_key is None else col("object_key") < stop_key
        if stop_key is not None or error_metrics["unreadable"]:
            staged = target.stage(
                valid_df.where(is_completed).join(
                    objects_df.where("NOT readable"), "object_key", "left_anti"
                )
            )
        totals_df = objects_df.where(is_completed).agg(
            count_if("readable").alias("objects_completed"),
            count_if(~col("readable")).alias("objects_unreadable"),
            zeroifnull(F.sum("good_rows")).alias("rows_emitted"),
            zeroifnull(F.sum("bad_rows")).alias("rows_dropped"),
            F.max("object_key").alias("last_key"),
        )
        batch = checkpoint and checkpoint.next_batch()
        metrics = target.written(batch) or target.publish(
            staged.noting(totals_df.first().asDict()), batch
        )

        position = {"object_key": metrics["last_key"] or start_after}
        if checkpoint:
            checkpoint.save(position)
        if stop_key is not None:
            raise RecordFailure({"object_key": stop_key}, position)
        return objects_df, metrics

    def _saved_key(self, checkpoint: Checkpoint | None) -> str | None:
        position = checkpoint and checkpoint.load()
        if position is not None and "object_key" not in position:
            raise CheckpointError("the saved position lacks object_key")
        return position and position["object_key"]

    def _is_due(self, start_after: str | None) -> Column:
        has_prefix = col("object_key").startswith(self.prefix)
        return (
            has_prefix
            if start_after is None
            else has_prefix & (col("object_key") > start_after)
        )

    def _scan(self, reader: DataFrameReader, start_after: str | None) -> DataFrame:
        df = reader.option("recursiveFileLookup", "true").load(
            self.bucket.folders(self.prefix)
        )
        return df.withColumn("object_key", self.bucket.scanned_key()).where(
            self._is_due(start_after)
        )

    def _raw_records(self, start_after: str | None) -> DataFrame:
        """Return one row per undecoded record, valid or not, with its `object_key`."""
        reader = self.bucket.spark.read
        if self.file_format == "jsonl":
            return self._scan(
                reader.format("text").option("lineSep", "\n"), start_after
            ).where(_is_filled())
        if self.file_format == "parquet":
            return self._parquet_rows(start_after)
        contents_df = self._scan(reader.format("binaryFile"), start_after)
        if is_splittable(self.encoding, self.delimiter):
            contents_df = split_csv_objects(
                self.bucket,
                contents_df,
                self.delimiter,
                not self.field_names,
                self.piece_bytes,
            )
        return self._csv_lines(contents_df)

    def _judged(self, raw_df: DataFrame) -> DataFrame:
        identity_mapper = column_mapper(
            {name: name for name in self.fields},
            error=missing_field_error(self.required),
        )
        decode = {
            "jsonl": self.decode_lines,
            "csv": self._decode_csv,
            "parquet": identity_mapper,
        }[self.file_format]
        return decode(raw_df).select("object_key", "payload", "error")

    def _parquet_rows(self, start_after: str | None) -> DataFrame:
        """Scan Parquet in a separate case-sensitive session, which Spark needs to match column names exactly."""
        spark = self.bucket.spark
        scratch_path = new_scratch_path(self.bucket.spark, "parquet-objects")
        scan_session = prepare(spark.newSession())
        scan_session.conf.set("spark.sql.caseSensitive", "true")
        df = self._scan(
            scan_session.read.format("parquet")
            .schema(self.schema)
            .option("ignoreCorruptFiles", "true"),
            start_after,
        )
        df.write.parquet(scratch_path)
        return spark.read.schema(df.schema).parquet(scratch_path)

    def _listed(self, start_after: str | None) -> DataFrame:
        listing_df = self.bucket.listing(self.prefix).where(self._is_due(start_after))
        if self.file_format == "parquet":
            listing_df = listing_df.withColumn(
                "_promised", self.bucket.parquet_row_count()
            )
        return materialize(listing_df)

    def _tallied(
        self, listing_df: DataFrame, records_df: DataFrame, valid_df: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Count records per object. A Parquet object is readable if the count matches the row count in its footer."""
        combined_df = union_by_name(
            [
                records_df.selectExpr("object_key", "1 AS seen"),
                valid_df.selectExpr("object_key", "1 AS good"),
            ]
        )
        counts_df = combined_df.groupBy("object_key").agg(
            count("good").alias("good_rows"),
            (count("seen") - count("good")).alias("bad_rows"),
        )
        joined_df = listing_df.join(counts_df, "object_key", "full").fillna(
            0, ["good_rows", "bad_rows"]
        )
        is_readable = lit(True)
        if self.file_format == "parquet":
            is_readable = col("_promised").eqNullSafe(
                col("good_rows") + col("bad_rows")
            )
        count_cols = [
            expr(f"if(readable, {name}, 0) AS {name}")
            for name in ("good_rows", "bad_rows")
        ]
        objects_df, observation = observe_metrics(
            joined_df.withColumn("readable", is_readable),
            bad_rows=zeroifnull(F.sum("bad_rows")),
            unreadable=count_if(~col("readable")),
            first_faulty=F.min(
                when(~col("readable") | (col("bad_rows") > 0), col("object_key"))
            ),
        )
        return (
            materialize(objects_df.select("object_key", *count_cols, "readable")),
            observation.get,
        )

    def _decoded(self, col_name: str) -> Column:
        return (
            col(col_name).cast("string")
            if self.encoding.upper() == "UTF-8"
            else F.decode(col_name, self.encoding)
        )

    def _csv_lines(self, contents_df: DataFrame) -> DataFrame:
        records_df = with_computed(
            contents_df, _records=csv_records(self._decoded("content"), self.delimiter)
        )
        if self.field_names:
            header, body = lit(list(self.field_names)), col("_records")
        else:
            header, body = csv_cells(get("_records", 0), self.delimiter), F.slice(
                "_records", 2, size("_records")
            )
        field_indices = record(
            **{
                name: array_position(header, name).cast("int") - 1
                for name in self.fields
            }
        )
        indexed_df = records_df.select(
            "object_key",
            field_indices.alias("_places"),
            size(header).alias("_width"),
            body.alias("_body"),
        )
        return indexed_df.select(
            "object_key", "_places", "_width", explode("_body").alias("_line")
        )

    def _decode_csv(self, lines_df: DataFrame) -> DataFrame:
        def parse_field(name: str, data_type: str) -> Column:
            cell = null_if_empty(get("_cells", col("_places")[name]))
            return (
                parse_strict_integer(cell) if data_type in ("int", "bigint") else cell
            ).try_cast(data_type)

        field_count_error = failure(
            "MalformedCsv", "the record has too few or too many cells"
        )
        error = when(
            size("_cells") == col("_width"), missing_field_error(self.required)
        ).otherwise(field_count_error)
        mapper = column_mapper(
            {
                name: parse_field(name, data_type)
                for name, data_type in self.fields.items()
            },
            error=error,
        )
        return mapper(
            with_computed(lines_df, _cells=csv_cells(col("_line"), self.delimiter))
        )
