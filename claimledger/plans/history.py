"""The registry over time: delivered snapshots, validity intervals and as-of totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimledger.functions.cleaning import NOT_INFORMED, cnpj_digits
from claimledger.operators.columns import REGISTRY_TOKENS, positions_by_token
from claimledger.session import broadcast_if_small
from claimledger.sources.records import read_records

ATTRIBUTES = ["registration_id", "legal_name", "state", "modality"]


def registry_records(files: DataFrame) -> DataFrame:
    """``read_records`` of registry files, whose columns are found by words in the header names."""
    return read_records(files, partial(positions_by_token, rules=REGISTRY_TOKENS), list(REGISTRY_TOKENS))


def registry_rows(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file and digits-only tax ID, from the first record with it.

    ``records`` are those with values, ``files`` names each path's ``snapshot_date``.
    A record without any digit in its tax ID has a null one, which is a group of
    its own.  Other values stay as delivered; empty ones are null.
    """
    values = F.struct("record_no", *[F.nullif(c, F.lit("")).alias(c) for c in ATTRIBUTES])
    cnpj = F.nullif(cnpj_digits(F.col("cnpj")), F.lit(""))
    first = records.groupBy("path", cnpj.alias("cnpj")).agg(F.min_by(values, "record_no").alias("first"))
    dates = broadcast_if_small(files.select("path", "snapshot_date"))
    return first.join(dates, "path").select("path", "cnpj", "snapshot_date", *[f"first.{c}" for c in ATTRIBUTES])


def registry_history(rows: DataFrame) -> DataFrame:
    """Validity intervals of each tax ID's registry attributes.

    A snapshot is all ``rows`` of one date; if several of its files list a tax
    ID, the smallest path counts.  An interval covers consecutive snapshots with
    equal attributes.  ``valid_to`` is the date of the first snapshot after it,
    null if there is none yet.
    """
    listed = rows.filter(F.col("cnpj").isNotNull())
    # One row per snapshot: small, whatever the size of the registry.
    dates = listed.select("snapshot_date").distinct()
    in_order = Window.orderBy("snapshot_date")
    dates = dates.select("snapshot_date", F.row_number().over(in_order).alias("number"), F.lead("snapshot_date").over(in_order).alias("next"))
    chosen = listed.groupBy("cnpj", "snapshot_date").agg(F.min_by(F.struct(*ATTRIBUTES), "path").alias("now"))
    chosen = chosen.join(broadcast_if_small(dates), "snapshot_date")
    by_date = Window.partitionBy("cnpj").orderBy("number")
    goes_on = (F.lag("number").over(by_date) == F.col("number") - 1) & F.lag("now").over(by_date).eqNullSafe(F.col("now"))
    starts = chosen.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(by_date)).groupBy("cnpj", "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next", "number").alias("valid_to"), F.first("now").alias("now"))
    return runs.select("cnpj", "valid_from", "valid_to", *[f"now.{c}" for c in ATTRIBUTES])


def state_totals_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Expenses per quarter and state, in the state that held on the day of the expense.

    Facts are first summed per tax ID and day.  These sums and the intervals' first
    days are then sorted together, so that each sum finds the latest interval
    before it without being paired with every one.  Facts outside all intervals,
    or in one without a state, count as ``N/I``.
    """
    days = fact.groupBy("cnpj", F.col("event_date").alias("day")).agg(F.sum("amount").alias("amount"), F.count("*").alias("n"))
    intervals = history.select("cnpj", F.col("valid_from").alias("day"), F.struct("state", "valid_to").alias("held"))
    both = days.unionByName(intervals, allowMissingColumns=True)
    latest = F.last("held", ignorenulls=True).over(
        Window.partitionBy("cnpj").orderBy("day", F.col("held").isNull()).rowsBetween(Window.unboundedPreceding, 0))
    holds = F.col("cnpj").isNotNull() & (F.col("latest.valid_to").isNull() | (F.col("latest.valid_to") > F.col("day")))
    state = F.coalesce(F.when(holds, F.col("latest.state")), F.lit(NOT_INFORMED))
    placed = both.withColumn("latest", latest).filter(F.col("n").isNotNull()).withColumn("state", state)
    return placed.groupBy(F.year("day").alias("year"), F.quarter("day").alias("quarter"), "state").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"), F.sum("n").alias("row_count"),
        F.count_distinct("cnpj").alias("insurer_count"))
