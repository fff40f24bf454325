"""The command line: take in feeds and catalogs, ``run`` any job on the shop's tables, or ``list`` the jobs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from stockroom import storage
from stockroom.jobs import discover_jobs
from stockroom.operators.cleansing import MissingColumnsError
from stockroom.operators.json_schema import ValidatorError
from stockroom.operators.validation import find_violations
from stockroom.plans.catalog.snapshot import snapshot_catalog
from stockroom.plans.collection.migration import migrate_collection
from stockroom.plans.ingest.archive import (
    FileNameClashError,
    import_csv_archive,
    import_parquet_files,
)
from stockroom.plans.ingest.blobs import ingest_blobs, ingest_container
from stockroom.plans.ingest.editions import compare_runs, list_published_runs, roll_back
from stockroom.plans.ingest.run import (
    QualityGate,
    RunOutputs,
    QualityGateError,
    collection_table,
    run_ingest,
)
from stockroom.session import create_session
from stockroom.sinks.document_store import open_store
from stockroom.sinks.files import write_table
from stockroom.sinks.imports import FileImports
from stockroom.sinks.publication import EditionNotFoundError
from stockroom.sources.addresses import (
    FetchError,
    UnsupportedFormatError,
    UnsupportedSchemeError,
)
from stockroom.sources.collections import MongoCollection, StoreReadError
from stockroom.sources.csv_records import MixedHeadersError
from stockroom.sources.exports import read_export
from stockroom.sources.feeds import SourceNotFoundError
from stockroom.sources.synthetic import DEFAULT_RECORDS
from stockroom.sources.tables import read_tables
from stockroom.sources.web import WebClient

logger = logging.getLogger(__name__)

# User errors, which are logged as a message instead of a stack trace.
_USER_ERRORS = (
    EditionNotFoundError,
    FetchError,
    FileNameClashError,
    MissingColumnsError,
    MixedHeadersError,
    QualityGateError,
    SourceNotFoundError,
    StoreReadError,
    UnsupportedFormatError,
    UnsupportedSchemeError,
    ValidatorError,
    storage.OverlapError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    with _configure_logging(options.log_file):
        try:
            options.command(options)
        except _USER_ERRORS as error:
            logger.error("%s", error)
            return 1
    return 0


def _ingest(options: argparse.Namespace) -> None:
    spark = create_session()
    collection = store = None
    if options.collection_table:
        collection = collection_table(spark, options.collection_table)
    if options.mongo_uri:
        store = open_store(
            spark, options.mongo_uri, options.mongo_db, options.mongo_collection
        )
    run_ingest(
        spark,
        options.output_json,
        options.source_uri,
        options.source_format,
        options.synth_records,
        per_file=options.per_file,
        fetch=WebClient(retries=options.retries),
        run_at=options.run_at,
        gate=QualityGate(options.max_invalid_share, options.max_shrink),
        single_file=options.single_file,
        collection=collection,
        store=store,
    )


def _ingest_blobs(options: argparse.Namespace) -> None:
    outcomes = ingest_blobs(
        create_session().read.parquet(options.requests),
        options.output_json,
        run_at=options.run_at,
    )
    path = f"{options.output_json.rstrip('/')}_blobs"
    logger.info(
        "Accounted for %d blobs in %s", write_table(outcomes, path).count(), path
    )


def _ingest_container(options: argparse.Namespace) -> None:
    kwargs = {
        name: getattr(options, name)
        for name in ("prefix", "quoted_line_breaks", "run_at")
    }
    ingest_container(create_session(), options.container, options.output_json, **kwargs)


def _recover(options: argparse.Namespace) -> None:
    _, publication = RunOutputs.beside(create_session(), options.output_json)
    logger.info(
        "Put the earlier outputs back"
        if publication.recover()
        else "The last run had finished"
    )
    print(*publication.retired_folders(), sep="\n")


def _list_runs(options: argparse.Namespace) -> None:
    for run in list_published_runs(create_session(), options.output_json):
        values = (
            run.summary.get(name)
            for name in ("run_at", "valid_records", "invalid_records", "source_uri")
        )
        print(
            run.number, "current" if run.is_current else "replaced", *values, sep="\t"
        )


def _compare_runs(options: argparse.Namespace) -> None:
    changes_df = compare_runs(
        create_session(), options.output_json, options.before, options.after
    )
    storage.require_no_overlap(
        changes_df.sparkSession, options.output_json, options.output_dir
    )
    for change_type, count in (
        write_table(changes_df, options.output_dir).groupBy("change").count().collect()
    ):
        logger.info("%d documents %s", count, change_type)


def _roll_back(options: argparse.Namespace) -> None:
    logger.info(
        "Run %d is current",
        roll_back(create_session(), options.output_json, options.to),
    )


def _import_archive(options: argparse.Namespace) -> None:
    import_files = (
        import_csv_archive if options.format == "csv" else import_parquet_files
    )
    reports_df = import_files(
        create_session(), options.archive_dir, options.output_dir, options.only_changed
    )
    logger.info("%s now holds %d reports", options.output_dir, reports_df.count())


def _withdraw_files(options: argparse.Namespace) -> None:
    imports = FileImports(create_session(), options.output_dir)
    logger.info(
        "Withdrew %d of %d files",
        imports.withdraw(F.col("file").isin(options.files)),
        len(options.files),
    )


def _compact_imports(options: argparse.Namespace) -> None:
    imports = FileImports(create_session(), options.output_dir)
    logger.info("Moved %d rows", imports.compact())
    print(*imports.expired_folders(), sep="\n")


def _migrate(options: argparse.Namespace) -> None:
    spark = create_session()
    store = open_store(
        spark, _get_mongo_uri(options), options.mongo_db, options.mongo_collection
    )
    stored_df, feed_df = read_tables(
        spark, options.data_dir, "inventory_store", "inventory_feed"
    )
    migrate_collection(stored_df, feed_df, store, options.output_dir, options.run_at)


def _test_validator(options: argparse.Namespace) -> None:
    docs_df = read_export(create_session(), options.documents)
    violations_df = find_violations(
        docs_df, "doc", "doc", validator=options.validator.read_text(encoding="utf-8")
    )
    for keyword, count in (
        write_table(violations_df, options.output_dir)
        .groupBy("keyword")
        .count()
        .collect()
    ):
        logger.info("%d violations of %s", count, keyword)


def _get_mongo_uri(options: argparse.Namespace) -> str:
    if not options.mongo_uri:
        raise StoreReadError("Give --mongo-uri or set MONGO_URI")
    return options.mongo_uri


def _snapshot_catalog(options: argparse.Namespace) -> None:
    collection = MongoCollection(
        _get_mongo_uri(options), options.mongo_db, options.mongo_collection
    )
    logger.info(
        "Saved %d documents",
        snapshot_catalog(create_session(), collection, options.table).count(),
    )


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    has_output = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        create_session(),
        options.data_dir,
        **({"output_dir": options.output_dir} if has_output else {}),
    )
    path = storage.join(options.output_dir, "result")
    logger.info("Wrote %d rows to %s", write_table(result_df, path).count(), path)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockroom", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True)

    def command(name: str, handler, help_text: str):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--log-file", type=Path, help="also log to this file")
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    option = command("ingest", _ingest, "Check, cleanse and publish an inventory feed.")
    option(
        "--source-uri",
        help="path, pattern or http(s), az or cluster address; default: built-in feed",
    )
    option("--source-format", help="csv (default), json or parquet")
    option(
        "--per-file",
        action="store_true",
        help="read each CSV or JSON file by its own columns",
    )
    option(
        "--retries",
        type=int,
        default=WebClient.retries,
        help="how often to resume a broken download",
    )
    option(
        "--synth-records",
        type=int,
        default=DEFAULT_RECORDS,
        help="rows of the built-in feed",
    )
    option("--output-json", required=True, help="folder to replace with the documents")
    option("--single-file", action="store_true", help="write the documents as one file")
    option(
        "--run-at", type=datetime.fromisoformat, help="load time to stamp; default: now"
    )
    option(
        "--max-invalid-share",
        type=float,
        default=1.0,
        help="publish nothing if more of the rows are rejected",
    )
    option(
        "--max-shrink",
        type=float,
        default=1.0,
        help="publish nothing if the documents get fewer by a larger share",
    )
    option("--collection-table", help="versioned table to merge the documents into")
    option(
        "--mongo-uri",
        default=os.getenv("MONGO_URI"),
        help="store or outbox folder; default: $MONGO_URI",
    )
    option("--mongo-db", default="shop", help="database in the store")
    option(
        "--mongo-collection", default="inventory", help="collection in that database"
    )

    option = command(
        "ingest-blobs",
        _ingest_blobs,
        "Ingest many blobs as one feed, and account for each.",
    )
    option(
        "--requests",
        required=True,
        help="Parquet table of file_id, source_uri and source_format",
    )
    option("--output-json", required=True, help="folder to replace with the documents")
    option(
        "--run-at", type=datetime.fromisoformat, help="load time to stamp; default: now"
    )

    option = command(
        "ingest-container",
        _ingest_container,
        "Ingest all blobs of a container, in any mix of formats.",
    )
    option(
        "--container",
        required=True,
        help="in the account of $AZURE_STORAGE_CONNECTION_STRING",
    )
    option("--prefix", default="", help="only the blobs whose names begin with this")
    option(
        "--quoted-line-breaks",
        action="store_true",
        help="let quoted CSV cells span lines",
    )
    option("--output-json", required=True, help="folder to replace with the documents")
    option(
        "--run-at", type=datetime.fromisoformat, help="load time to stamp; default: now"
    )

    option = command(
        "recover",
        _recover,
        "Undo a run that died while publishing, and list the folders that can go.",
    )
    option(
        "--output-json",
        required=True,
        help="the folder of documents that the run was given",
    )

    option = command(
        "list-runs",
        _list_runs,
        "Show each kept run: number, state, time, documents, rejects, source.",
    )
    option(
        "--output-json",
        required=True,
        help="the folder of documents that the runs were given",
    )

    option = command(
        "compare-runs",
        _compare_runs,
        "List the documents that differ between two runs.",
    )
    option("before", type=int, help="a run's number")
    option("after", type=int, help="another run's number")
    option(
        "--output-json",
        required=True,
        help="the folder of documents that the runs were given",
    )
    option("--output-dir", required=True, help="folder to replace with the differences")

    option = command(
        "roll-back", _roll_back, "Publish the outputs of another run again."
    )
    option(
        "--output-json",
        required=True,
        help="the folder of documents that the runs were given",
    )
    option(
        "--to",
        type=int,
        help="the run's number; default: the one before the current run",
    )

    option = command(
        "import-archive",
        _import_archive,
        "Import files of any size and layout into one table.",
    )
    option(
        "--archive-dir",
        required=True,
        help="folder of files; CSV files are named by their load",
    )
    option("--format", choices=("csv", "parquet"), default="csv", help="default: csv")
    option(
        "--output-dir",
        required=True,
        help="give the same folder again to add or replace files",
    )
    option(
        "--only-changed",
        action="store_true",
        help="skip files whose size and time of change are as last imported",
    )

    option = command(
        "withdraw-files", _withdraw_files, "Take back all rows of some imported files."
    )
    option(
        "files",
        nargs="+",
        metavar="FILE",
        help="path within the folder that it came in",
    )
    option("--output-dir", required=True, help="the folder that the imports were given")

    option = command(
        "compact-imports",
        _compact_imports,
        "Shed replaced rows, and list the folders that can go.",
    )
    option("--output-dir", required=True, help="the folder that the imports were given")

    option = command(
        "snapshot-catalog",
        _snapshot_catalog,
        "Copy the product collection from MongoDB to a table.",
    )
    option(
        "--mongo-uri",
        default=os.getenv("MONGO_URI"),
        help="the store; default: $MONGO_URI",
    )
    option("--mongo-db", default="shop", help="database in the store")
    option("--mongo-collection", default="products", help="collection in that database")
    option("--table", required=True, help="versioned table that takes the snapshot")

    option = command(
        "migrate",
        _migrate,
        "Move the collection into a store with a validator, and catch it up.",
    )
    option("--data-dir", required=True, help="folder with the shop's tables")
    option(
        "--mongo-uri",
        default=os.getenv("MONGO_URI"),
        help="the store; default: $MONGO_URI",
    )
    option("--mongo-db", default="shop", help="database in the store")
    option(
        "--mongo-collection", default="inventory", help="collection in that database"
    )
    option(
        "--run-at", type=datetime.fromisoformat, help="load time to stamp; default: now"
    )
    option(
        "--output-dir",
        required=True,
        help="takes the outcomes, the quarantine and the summary",
    )

    option = command(
        "try-validator",
        _test_validator,
        "List all that a validator would refuse in some documents.",
    )
    option("--validator", type=Path, required=True, help="file with a $jsonSchema")
    option("--documents", required=True, help="JSON Lines files")
    option("--output-dir", required=True, help="folder to replace with the violations")

    option = command(
        "run", _run, "Run one job and write its result as Parquet to OUTPUT_DIR/result."
    )
    option("job", choices=discover_jobs(), metavar="JOB", help="see the list command")
    option("--data-dir", required=True, help="folder with the shop's tables")
    option(
        "--output-dir", required=True, help="give the same folder again to resume a job"
    )

    command("list", _list_jobs, "Name every job and what it does.")
    return parser


@contextmanager
def _configure_logging(log_file: Path | None) -> Iterator[None]:
    handlers = [logging.StreamHandler(sys.stderr)]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    library_logger = logging.getLogger("stockroom")
    library_logger.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        library_logger.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            library_logger.removeHandler(handler)
            handler.close()
