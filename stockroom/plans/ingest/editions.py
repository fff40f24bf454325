"""List, compare and roll back published runs of the inventory job."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions.text import matching_labels
from stockroom.operators.documents import CONTENT_PATHS
from stockroom.operators.merge import join_stored_and_incoming
from stockroom.plans.ingest.run import RunOutputs, read_saved_summary
from stockroom.schema import DOCUMENT_SCHEMA
from stockroom.sinks.table import empty_dataframe


class PublishedRun(NamedTuple):
    """A published run whose outputs are all still retained."""

    number: int
    is_current: bool
    outputs: RunOutputs
    summary: dict


def list_published_runs(spark: SparkSession, output_json: str) -> list[PublishedRun]:
    """Return the runs published to ``output_json`` that are still readable, oldest first."""
    outputs, publication = RunOutputs.beside(spark, output_json)
    runs_with_paths = (
        (edition, outputs.at(edition.paths)) for edition in publication.editions()
    )
    return [
        PublishedRun(
            run.number, run.is_current, paths, read_saved_summary(spark, paths)
        )
        for run, paths in runs_with_paths
    ]


def roll_back(
    spark: SparkSession, output_json: str, run_number: int | None = None
) -> int:
    """Restore a run's outputs and return its number. Defaults to the run before the current one.

    All outputs are swapped together using only renames. Data loaded into a collection or store is not rolled back.
    """
    return RunOutputs.beside(spark, output_json)[1].restore(run_number)


def read_run_documents(
    spark: SparkSession, output_json: str, run_number: int
) -> DataFrame:
    """Lazily read one run's documents. The DataFrame is valid until that run is replaced or restored."""
    outputs, publication = RunOutputs.beside(spark, output_json)
    path = outputs.at(publication.edition(run_number).paths).documents
    return (
        spark.read.schema(DOCUMENT_SCHEMA).json(storage.literal(path))
        if path
        else empty_dataframe(spark, DOCUMENT_SCHEMA)
    )


def compare_runs(
    spark: SparkSession, output_json: str, old_run: int, new_run: int
) -> DataFrame:
    """Diff the published documents of two runs, returning one row for each ``_id`` whose document differs.

    ``change`` is added, removed or changed. ``fields`` lists the paths that differ in a changed document, ignoring
    the load time, and ``available_change`` is the difference in available units. Uses a single join on unique keys.
    """
    old, new = F.col("stored"), F.col("incoming")
    joined = join_stored_and_incoming(
        read_run_documents(spark, output_json, old_run),
        read_run_documents(spark, output_json, new_run),
        "_id",
    )
    is_in_both = old.isNotNull() & new.isNotNull()
    changed_by_path = {
        p: is_in_both & ~F.col(f"stored.{p}").eqNullSafe(F.col(f"incoming.{p}"))
        for p in CONTENT_PATHS
    }
    old_units, new_units = (
        F.zeroifnull(document["stock"]["available"].cast("bigint"))
        for document in (old, new)
    )
    return joined.select(
        "_id",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        matching_labels(changed_by_path).alias("fields"),
        (new_units - old_units).alias("available_change"),
    ).filter("change <> 'changed' OR size(fields) > 0")
