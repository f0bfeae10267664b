"""Ingest offline point-of-sale uploads: parse rows, quarantine rejects and upsert corrections."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import narrowed_to, union_by_name
from rxledger.session import materialize
from rxledger.sources.store import Commit, Store
from rxledger.sources.uploads import OK, SALE_ITEM_FIELDS, parse_sale_item_uploads

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
SALE_LINES = "sale_lines"

Parser = Callable[[DataFrame], DataFrame]


def ingest_uploads(uploads: DataFrame, parse: Parser, store: Store) -> DataFrame:
    """Append lines that have not been ingested yet to `ACCEPTED` or `QUARANTINE`.

    Returns every line ingested so far, with its `status` and, if accepted, its parsed values.
    """
    with store.commit() as commit:
        _ingest(uploads, parse, commit)
    accepted = store.read(ACCEPTED).withColumn("status", F.lit(OK))
    rejected = store.read(QUARANTINE).select("line_id", F.col("reason").alias("status"))
    return union_by_name([rejected, accepted])


def upsert_sale_item_corrections(
    lines: DataFrame, uploads: DataFrame, store: Store
) -> DataFrame:
    """Upsert uploaded sale lines into a stored copy of `lines`, and return the full table.

    Keeps the valid line with the highest `line_id` for each `sale_item_id`, across all runs.
    `origin` is `kept`, `updated` or `inserted`, always relative to the initial snapshot.
    """
    if SALE_LINES not in store:
        initial_metadata = {
            "origin": F.lit("kept"),
            "line_id": F.lit(None).cast("bigint"),
        }
        with store.commit() as commit:
            commit.replace(
                SALE_LINES,
                lines.select(*SALE_ITEM_FIELDS).withColumns(initial_metadata),
            )
    with store.commit() as commit:
        accepted = _ingest(uploads, parse_sale_item_uploads, commit)
        commit.upsert(
            SALE_LINES,
            _get_latest_corrections(accepted, store.read(SALE_LINES)),
            ["sale_item_id"],
        )
    return store.read(SALE_LINES).drop("line_id")


def _ingest(uploads: DataFrame, parse: Parser, commit: Commit) -> DataFrame:
    """Parse and store the new lines, and return those that were accepted."""
    store = commit.store
    if ACCEPTED in store:
        ingested_ids = union_by_name(
            store.read(table).select("line_id") for table in (ACCEPTED, QUARANTINE)
        )
        uploads = uploads.join(
            narrowed_to(ingested_ids, uploads, ["line_id"]), "line_id", "left_anti"
        )
    parsed = materialize(parse(uploads))
    is_valid = F.col("status") == OK
    rejected = parsed.filter(~is_valid).withColumnRenamed("status", "reason")
    commit.append(
        QUARANTINE, rejected.select("line_id", "file_name", "raw_line", "reason")
    )
    return commit.append(
        ACCEPTED, parsed.filter(is_valid).drop("file_name", "raw_line", "status")
    )


def _get_latest_corrections(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    latest = (
        accepted.groupBy("sale_item_id")
        .agg(F.max_by(F.struct(*accepted.columns), "line_id").alias("line"))
        .select("line.*")
    )
    current = (
        narrowed_to(stored, accepted, ["sale_item_id"])
        .groupBy("sale_item_id")
        .agg(
            F.max("line_id").alias("current_line_id"),
            F.bool_or(F.col("origin") != "inserted").alias("was_in_first_copy"),
        )
    )
    return (
        latest.join(current, "sale_item_id", "left")
        .filter(
            F.col("current_line_id").isNull()
            | (F.col("line_id") > F.col("current_line_id"))
        )
        .withColumn(
            "origin",
            F.when(F.col("was_in_first_copy"), "updated").otherwise("inserted"),
        )
        .select(*stored.columns)
    )
