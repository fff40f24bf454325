"""Migrating the collection to a document store that enforces schema validation."""

import json
import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.documents import feed_documents
from stockroom.plans.ingest.run import resolve_load_time
from stockroom.session import configure
from stockroom.sinks.document_store import DocumentStore, upsert_documents
from stockroom.sinks.publication import Publication

logger = logging.getLogger(__name__)

SUMMARY_FILE = "migration_summary.json"


def migrate_collection(
    stored: DataFrame,
    feed: DataFrame,
    store: DocumentStore,
    output_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Upsert the stored documents unchanged (phase 1), then the feed's (phase 2), and return the write outcomes.

    Validation is left to the store, and a rejected document doesn't block the others. The result has one row
    per ``phase`` and ``_id``, with its ``outcome``, the field paths that failed validation as ``reasons``,
    and the number of documents ``written`` in that phase.

    The ``outcomes``, a ``quarantine`` of rejected documents and a summary are replaced together in
    ``output_dir``. Rerunning with the same ``run_at`` is idempotent for the store and the quarantine.
    """
    spark = configure(stored.sparkSession)
    run_at = resolve_load_time(run_at)
    # Materialize first so that an unreadable feed fails the run before anything is written to the store.
    incoming = storage.materialize(feed_documents(feed, run_at), "documents")
    results = {
        phase: upsert_documents(documents, store)
        for phase, documents in enumerate((stored, incoming), 1)
    }
    counts = [
        {"phase": phase} | result.receipt._asdict() for phase, result in results.items()
    ]
    logger.info("Migrated to %s: %s", store, counts)

    invalid_paths = F.array_join(
        F.sort_array(F.array_distinct("reasons.path")), ","
    ).alias("reasons")
    outcomes, rejected = [], []
    for phase, result in results.items():
        written = F.lit(result.receipt.written).cast("bigint").alias("written")
        outcomes.append(
            result.outcomes.select(
                F.lit(phase).alias("phase"), "_id", "outcome", invalid_paths, written
            )
        )
        rejected.append(result.refused.select(F.lit(phase).alias("phase"), "*"))
    outputs = Publication(spark, output_dir, ["outcomes", "quarantine", SUMMARY_FILE])
    with outputs.replacing() as staging_paths:
        reduce(DataFrame.union, outcomes).write.parquet(staging_paths["outcomes"])
        reduce(DataFrame.union, rejected).write.parquet(staging_paths["quarantine"])
        summary = {"store": repr(store), "run_at": run_at.isoformat(), "phases": counts}
        storage.write_text(
            spark, staging_paths[SUMMARY_FILE], json.dumps(summary) + "\n"
        )
    return spark.read.schema(outcomes[0].schema).parquet(outputs.path("outcomes"))
