"""Run the inventory ingestion job on any feed."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import uris
from stockroom.operators.cleansing import (
    rejected_rows,
    find_schema_issues,
    valid_reports,
    select_feed_with_rules,
)
from stockroom.operators.documents import JSON_OPTIONS, to_nested_documents
from stockroom.operators.history import get_latest_reports_with_lineage
from stockroom.operators.merge import resolve_merge_actions
from stockroom.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, KEY_COLUMN
from stockroom.session import run_concurrently
from stockroom.sinks.document_store import DocumentStore, LoadCounts, upsert_documents
from stockroom.sinks.publication import Publication
from stockroom.sinks.table import VersionedTable
from stockroom.sources import deliveries, remote
from stockroom.sources.addresses import Source
from stockroom.sources.feeds import file_location, read_feed, read_file_lines
from stockroom.sources.synthetic import DEFAULT_RECORDS
from stockroom.sources.web import WebClient

logger = logging.getLogger(__name__)

SUMMARY_FILE = "pipeline_summary.json"
SUMMARY_SCHEMA = """
    source_uri string, source_format string, run_at timestamp,
    schema_valid boolean, schema_errors array<string>,
    input_records bigint, invalid_records bigint, valid_records bigint, superseded_records bigint,
    mongo_loaded boolean
"""
# Columns that identify a row's source. Rejected rows retain whichever of these the feed has.
_PROVENANCE_COLUMNS = (
    "load_no",
    "blob_name",
    "_corrupt_record",
    *deliveries.PROVENANCE_COLUMNS,
)


@dataclass(frozen=True)
class RunSummary:
    """Metrics for one run. The invalid, valid and superseded counts sum to the input count."""

    source_uri: str
    source_format: str
    run_at: datetime
    schema_errors: Sequence[str]
    input_records: int
    #: Number of rejected rows, including duplicates.
    invalid_records: int
    #: Number of output documents, one per record key.
    valid_records: int
    #: Whether the documents were also loaded into a collection or a document store.
    mongo_loaded: bool = False
    #: Load counts from the document store, if one was used.
    store: LoadCounts | None = None

    @property
    def superseded_records(self) -> int:
        return self.input_records - self.invalid_records - self.valid_records

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the summary as a single JSON record."""
        record = asdict(self) | {
            "run_at": self.run_at.isoformat(),
            "schema_valid": not self.schema_errors,
            "superseded_records": self.superseded_records,
        }
        if record.pop("store"):
            record["store"] = self.store._asdict()
        storage.write_text(spark, path, json.dumps(record) + "\n")


class QualityGateError(ValueError):
    """Raised when a run fails its quality gate, before anything is loaded or published."""


@dataclass(frozen=True)
class QualityGate:
    """Thresholds that stop a corrupt or truncated delivery from replacing good outputs. The defaults pass any run."""

    #: Maximum fraction of input rows that may be rejected.
    max_invalid_share: float = 1.0
    #: Maximum fractional drop in document count relative to the currently published output.
    max_shrink: float = 1.0

    def __post_init__(self):
        if not (0 <= self.max_invalid_share <= 1 and 0 <= self.max_shrink <= 1):
            raise QualityGateError("The limits of a gate are shares from 0 to 1")

    def check(self, summary: RunSummary, published_records: int) -> None:
        """Raise a ``QualityGateError`` listing every threshold the run exceeds, if any."""
        violations = []
        if (
            summary.invalid_records / max(summary.input_records, 1)
            > self.max_invalid_share
        ):
            violations.append(
                f"{summary.invalid_records} of its {summary.input_records} rows are invalid"
            )
        if (published_records - summary.valid_records) / max(
            published_records, 1
        ) > self.max_shrink:
            violations.append(
                f"it would replace {published_records} documents with {summary.valid_records}"
            )
        if violations:
            raise QualityGateError(
                f"{summary.source_uri} was not published: {' and '.join(violations)}"
            )


@dataclass(frozen=True)
class IngestResult:
    """DataFrames that read a run's published outputs, plus the run summary."""

    documents: DataFrame
    quarantine: DataFrame
    summary: RunSummary


class ScreenedFeed(NamedTuple):
    """A feed split into valid and rejected rows, both lazily evaluated."""

    reports: DataFrame
    rejects: DataFrame
    #: Observes the total input row ``count``, available once the rejected rows are written.
    rows: Observation
    findings: Sequence[str] = ()


class RunOutputs(NamedTuple):
    """The names or paths of every output a run can publish."""

    documents: str | None
    quarantine: str | None
    #: Schema check results for each file, if files were validated individually.
    files: str | None
    #: Documents rejected by the document store.
    refused: str | None
    summary: str | None

    @classmethod
    def beside(
        cls, spark: SparkSession, output_json: str
    ) -> tuple["RunOutputs", Publication]:
        """Return the output names derived from ``output_json`` and the ``Publication`` that manages them."""
        parent_dir, name = storage.split(spark, output_json)
        names = cls(
            name, f"{name}_quarantine", f"{name}_files", f"{name}_refused", SUMMARY_FILE
        )
        return names, Publication(spark, parent_dir, names)

    def at(self, paths: Mapping[str, str]) -> "RunOutputs":
        """Resolve each output name to its path, or to None if it is not in ``paths``."""
        return RunOutputs(*map(paths.get, self))


def get_published_outputs(spark: SparkSession, output_json: str) -> RunOutputs:
    """Return the output paths of the last completed run, even if a later run crashed while publishing."""
    names, publication = RunOutputs.beside(spark, output_json)
    return names.at(publication.current())


def read_saved_summary(spark: SparkSession, outputs: RunOutputs) -> dict:
    """Read a run's saved summary, or return an empty dict if there is none."""
    return (
        json.loads(storage.read_text(spark, outputs.summary)) if outputs.summary else {}
    )


def collection_table(spark: SparkSession, path: str, **options) -> VersionedTable:
    """Return the inventory collection as a table that tracks each document's last ``action`` and its version."""
    return VersionedTable(
        spark,
        path,
        "_id",
        f"{DOCUMENT_SCHEMA}, action string, action_version int",
        **options,
    )


def load_documents(
    collection: VersionedTable, documents: DataFrame, on_match: Column | None = None
) -> None:
    """Upsert materialized documents into the collection. Only the incoming keys are written."""
    version = collection.make_room(documents)
    merged = build_merge_rows(collection, documents, on_match)
    collection.upsert(
        merged.withColumn("action_version", F.lit(version.number + 1)), in_buckets=True
    )


def build_merge_rows(
    collection: VersionedTable, documents: DataFrame, on_match: Column | None = None
) -> DataFrame:
    """Return the rows a load would write, each with its merge ``action``.

    By default an incoming document replaces the stored one, so only the stored keys are read. ``on_match``
    overrides this, as in ``resolve_merge_actions``.
    """
    if on_match is not None:
        incoming = documents.select(
            "_id", F.struct(*DOCUMENT_COLUMNS).alias("incoming")
        )
        return resolve_merge_actions(
            collection.with_stored(incoming, *DOCUMENT_COLUMNS),
            DOCUMENT_COLUMNS,
            on_match,
        )
    action = F.when(F.isnull("stored"), "inserted").otherwise("replaced")
    return collection.with_stored(documents, "_id").select(
        *DOCUMENT_COLUMNS, action.alias("action")
    )


def read_with_last_load_action(collection: VersionedTable) -> DataFrame:
    """Read all documents with their ``action`` from the last load, or ``kept`` if they were not in that load."""
    version = collection.version()
    action = F.when(
        F.col("action_version") == version.number, F.col("action")
    ).otherwise("kept")
    return collection.read(version).select(*DOCUMENT_COLUMNS, action.alias("action"))


def run_ingest(
    spark: SparkSession,
    output_json: str,
    source_uri: str | None = None,
    source_format: str | None = None,
    synthetic_records: int = DEFAULT_RECORDS,
    *,
    per_file: bool = False,
    fetch: remote.Fetcher | WebClient = WebClient(),
    **options,
) -> IngestResult:
    """Read a source and ``ingest`` it with the given options. Defaults to the built-in synthetic feed.

    Use ``per_file`` for directories of CSV or JSON files with differing columns. ``fetch`` downloads
    sources that can't be read in place.

    Raises ``UnsupportedSchemeError``, ``UnsupportedFormatError``, ``SourceNotFoundError``,
    ``FetchError``, ``OverlapError``, ``MissingColumnsError`` or ``QualityGateError``, all before any output is modified.
    """
    source = Source.resolve(source_uri, source_format)
    if source.kind in ("local", "cluster"):
        storage.require_no_overlap(
            spark, file_location(source), *_replaced_folders(spark, output_json)
        )
    logger.info("Reading %s", source)
    if (
        per_file
        and source.kind != "synthetic"
        and source.format in deliveries.TEXT_FORMATS
    ):
        lines = deliveries.parse_file_lines(
            read_file_lines(spark, source, fetch), source.format
        )
        lines = storage.materialize(lines, "lines")
        return ingest_lines(
            lines,
            lines.select("file_id", "source_uri").distinct(),
            source,
            output_json,
            **options,
        )
    return ingest(
        read_feed(spark, source, synthetic_records, fetch),
        source,
        output_json,
        **options,
    )


def ingest(
    feed: DataFrame, source: Source, output_json: str, **options
) -> IngestResult:
    """Validate and cleanse a raw feed, then ``publish`` it with the given options."""
    input_metrics = Observation()
    rejects = rejected_rows(
        feed.observe(input_metrics, F.count("*").alias("count")),
        *_provenance_columns(feed),
    )
    screened = ScreenedFeed(
        valid_reports(feed, *_provenance_columns(feed)),
        rejects,
        input_metrics,
        find_schema_issues(feed.schema),
    )
    return publish(screened, source, output_json, **options)


def ingest_checked(
    validated: DataFrame, source: Source, output_json: str, **options
) -> IngestResult:
    """Ingest the output of ``cleanse_and_validate``, for files whose column types differ."""
    input_metrics = Observation()
    rejects = validated.observe(input_metrics, F.count("*").alias("count")).filter(
        F.isnotnull("rejected")
    )
    screened = ScreenedFeed(
        validated.filter(F.isnull("rejected")),
        rejects.select("rejected.*", *_provenance_columns(validated)),
        input_metrics,
    )
    return publish(screened, source, output_json, **options)


def publish(
    feed: ScreenedFeed,
    source: Source,
    output_json: str,
    *,
    run_at: datetime | None = None,
    collection: VersionedTable | None = None,
    store: DocumentStore | None = None,
    gate: QualityGate | None = None,
    single_file: bool = False,
    file_checks: DataFrame | None = None,
    trace: Sequence[str] = (),
) -> IngestResult:
    """Publish a feed's documents and optionally load them into a collection or a document store.

    The ``output_json`` directory is overwritten with the documents as JSON Lines, and the other ``RunOutputs`` are
    written alongside it. Each output is staged once, and all are committed together after the loads succeed, so a
    failure at any step leaves the previous run's outputs intact. Reruns with the same ``run_at`` are idempotent,
    including the loads. If given, ``gate`` checks the run's counts before anything is loaded.

    Use ``single_file`` for small outputs that a downstream tool reads as one file. ``file_checks`` replaces the
    feed's own schema issues when its source files were validated individually. ``trace`` adds lineage fields from
    ``get_latest_reports_with_lineage`` to the published documents.
    """
    spark = feed.reports.sparkSession
    if collection is not None:
        storage.require_no_overlap(
            spark, collection.path, *_replaced_folders(spark, output_json)
        )
    run_at = resolve_load_time(run_at)
    schema_issues = (
        feed.findings if file_checks is None else _distinct_findings(file_checks)
    )
    if schema_issues:
        logger.warning(
            "The schema of %s is not as expected: %s", source.logged_uri, schema_issues
        )

    documents = to_nested_documents(
        get_latest_reports_with_lineage(feed.reports, *trace), run_at, *trace
    )
    documents = documents.repartition(1) if single_file else documents
    names, publication = RunOutputs.beside(spark, output_json)
    with publication.replacing() as paths:
        staging_paths = names.at(paths)
        # Observe the counts during the two writes, so the feed is only scanned twice and shuffled once.
        invalid_metrics = Observation()
        valid_metrics = Observation()
        row_count = F.count("*").alias("count")
        run_concurrently(
            spark,
            lambda: documents.observe(valid_metrics, row_count)
            .write.options(**JSON_OPTIONS)
            .json(staging_paths.documents),
            lambda: feed.rejects.observe(invalid_metrics, row_count).write.parquet(
                staging_paths.quarantine
            ),
            *(
                []
                if file_checks is None
                else [lambda: file_checks.write.parquet(staging_paths.files)]
            ),
        )

        counts = (
            observation.get["count"]
            for observation in (feed.rows, invalid_metrics, valid_metrics)
        )
        has_load_target = collection is not None or store is not None
        summary = RunSummary(
            source.logged_uri,
            source.format,
            run_at,
            schema_issues,
            *counts,
            has_load_target,
        )
        if gate is not None:
            gate.check(
                summary,
                read_saved_summary(spark, names.at(publication.current())).get(
                    "valid_records", 0
                ),
            )

        staged_documents = spark.read.schema(documents.schema).json(
            staging_paths.documents
        )
        if collection is not None:
            load_documents(collection, staged_documents)
        if store is not None:
            load_counts, _, rejected_documents = upsert_documents(
                staged_documents, store
            )
            rejected_documents.write.parquet(staging_paths.refused)
            summary = replace(summary, store=load_counts)
        summary.write(spark, staging_paths.summary)
    logger.info("Finished: %s", summary)
    return IngestResult(
        spark.read.schema(documents.schema).json(publication.path(names.documents)),
        spark.read.schema(feed.rejects.schema).parquet(
            publication.path(names.quarantine)
        ),
        summary,
    )


def ingest_deliveries(
    files: DataFrame, source: Source, output_json: str, **options
) -> IngestResult:
    """Parse the delivered files that match the source's format and pass them to ``ingest_lines``."""
    lines = storage.materialize(
        deliveries.parse_lines(files, (source.format,)), "lines"
    )
    return ingest_lines(lines, files, source, output_json, **options)


def ingest_lines(
    lines: DataFrame, files: DataFrame, source: Source, output_json: str, **options
) -> IngestResult:
    """Ingest the materialized, parsed lines of ``files`` (file_id, source_uri), using each file's own schema.

    Files missing a feed column are skipped. Each file's schema issues, and any missing columns
    that caused it to be skipped, are written to a ``_files``-suffixed directory alongside the output.
    """
    redacted_uris = files.select(
        "file_id", uris.without_secrets(F.col("source_uri")).alias("logged_uri")
    )
    file_checks = storage.materialize(
        deliveries.check_file_schemas(lines).join(redacted_uris, "file_id"), "checks"
    )
    feed = deliveries.extract_feed_rows(
        lines, deliveries.find_unusable_files(file_checks)
    )
    return ingest(feed, source, output_json, file_checks=file_checks, **options)


def count_records(feed: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the four run summary counts, overall or per group, without building documents."""
    raw, rules = select_feed_with_rules(feed, *group_cols)
    record_key = F.when(~rules.is_rejected, rules.trimmed[KEY_COLUMN]).alias("record")
    counts_per_key = raw.groupBy(*group_cols, record_key).count()
    is_valid = F.col("record").isNotNull()

    def sum_or_zero(value):
        return F.coalesce(F.sum(value), F.lit(0))

    return counts_per_key.groupBy(*group_cols).agg(
        sum_or_zero("count").alias("input_records"),
        sum_or_zero(F.when(~is_valid, F.col("count"))).alias("invalid_records"),
        F.count("record").alias("valid_records"),
        sum_or_zero(F.when(is_valid, F.col("count") - 1)).alias("superseded_records"),
    )


def dry_run(
    feed: DataFrame, source: Source, run_at: datetime | None = None
) -> RunSummary:
    """Return the summary ``ingest`` would produce, in a single pass and without writing anything."""
    counts = count_records(feed).drop("superseded_records").first().asDict()
    schema_issues = find_schema_issues(feed.schema)
    return RunSummary(
        source.logged_uri,
        source.format,
        resolve_load_time(run_at),
        schema_issues,
        **counts,
    )


def resolve_load_time(run_at: datetime | None) -> datetime:
    """Return the run timestamp (default: now) in UTC, truncated to the documents' millisecond precision."""
    run_at = run_at or datetime.now(UTC)
    run_at_utc = run_at.astimezone(UTC) if run_at.tzinfo else run_at.replace(tzinfo=UTC)
    return run_at_utc.replace(microsecond=run_at_utc.microsecond // 1000 * 1000)


def _provenance_columns(feed: DataFrame) -> list[str]:
    return [name for name in _PROVENANCE_COLUMNS if name in feed.columns]


def _distinct_findings(file_checks: DataFrame) -> list[str]:
    """Collect the distinct schema issues. With only nine columns, the result stays small for any number of files."""
    return [
        issue
        for _, issue in sorted(
            file_checks.select(F.inline("findings")).distinct().collect()
        )
    ]


def _replaced_folders(spark: SparkSession, output_json: str) -> list[str]:
    names, publication = RunOutputs.beside(spark, output_json)
    return list(map(publication.path, names))
