"""Streaming and restartable consolidation give exactly the batch result."""

import collections
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from claimledger import jobs
from claimledger.plans.consolidate import consolidate_claims
from claimledger.plans.quality import quality_report
from claimledger.streaming import consolidate as S


def frozen(v):
    return tuple(frozen(x) for x in v) if isinstance(v, (list, tuple)) else v


def bag(df):
    return collections.Counter(frozen(r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "ledger_lines.parquet"))
    registry = spark.read.parquet(os.path.join(small_dir, "insurer_registry.parquet"))
    return lines, registry


def staged_arrivals(spark, lines, parts=3):
    """Write the lines as several Parquet files; every file's lines are spread over two parts."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    keyed = lines.withColumn("_part", F.pmod(F.col("line_no"), F.lit(parts)))
    for p in range(parts):
        keyed.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return folder


def test_stream_equals_batch_and_survives_restart(spark, inputs):
    lines, registry = inputs
    folder = staged_arrivals(spark, lines)
    out = tempfile.mkdtemp(prefix="stream-")
    stream = (
        spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(folder)
    )
    handler = S.StreamingConsolidation(spark, registry, os.path.join(out, "tables"))
    checkpoint = os.path.join(out, "checkpoint")
    S.run_stream(spark, stream, handler, checkpoint)
    want = bag(consolidate_claims(lines, registry))
    assert bag(handler.expenses()) == want
    assert bag(handler.findings()) == bag(quality_report(consolidate_claims(lines, registry)))
    # A restart from the same checkpoint finds nothing new and adds nothing.
    again = S.StreamingConsolidation(spark, registry, os.path.join(out, "tables"))
    S.run_stream(spark, stream, again, checkpoint)
    assert bag(again.expenses()) == want


def test_replayed_batch_is_idempotent(spark, inputs):
    lines, registry = inputs
    out = tempfile.mkdtemp(prefix="replay-")
    handler = S.StreamingConsolidation(spark, registry, out)
    handler.process_batch(lines, 0)
    handler.process_batch(lines, 0)
    assert bag(handler.expenses()) == bag(consolidate_claims(lines, registry))


def as_file(lines, member):
    """The lines of the file with the most claims, under another member name."""
    return lines.withColumn("member", F.lit(member))


@pytest.fixture(scope="module")
def one_file(inputs):
    lines, registry = inputs
    top = consolidate_claims(lines, registry).groupBy("archive", "member").count().orderBy(F.desc("count"), "archive", "member").first()
    return lines.filter((F.col("archive") == top.archive) & (F.col("member") == top.member)).persist()


def test_file_that_pauses_while_another_arrives(spark, inputs, one_file):
    _, registry = inputs
    early, late = F.col("line_no") <= 20, F.col("line_no") > 20
    paused, other = as_file(one_file, "paused.csv"), as_file(one_file, "other.csv")
    handler = S.StreamingConsolidation(spark, registry, tempfile.mkdtemp(prefix="pause-"))
    handler.process_batch(paused.filter(early), 0)
    handler.process_batch(other.filter(late), 1)
    assert bag(handler.expenses(gapless_only=True)) == bag(consolidate_claims(paused.filter(early), registry))
    handler.process_batch(paused.filter(late), 2)
    handler.process_batch(other.filter(early), 3)
    want = consolidate_claims(paused.unionByName(other), registry)
    assert bag(want)
    assert bag(handler.expenses()) == bag(handler.expenses(gapless_only=True)) == bag(want)
    assert bag(handler.findings()) == bag(quality_report(want))


def test_restart_with_a_new_file_after_one_without_claims(spark, inputs, one_file):
    _, registry = inputs
    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-")
    header_only = as_file(one_file.filter("line_no = 1"), "header.csv")
    arrived = None
    for part in (header_only, as_file(one_file, "first.csv"), as_file(one_file, "second.csv")):
        part.coalesce(1).write.mode("append").parquet(folder)
        arrived = part if arrived is None else arrived.unionByName(part)
        handler = S.StreamingConsolidation(spark, registry, os.path.join(out, "tables"))
        stream = S.ledger_stream(spark, folder, "*.parquet", one_file.schema)
        S.run_stream(spark, stream, handler, os.path.join(out, "checkpoint"))
        assert bag(handler.expenses()) == bag(consolidate_claims(arrived, registry))
        assert bag(handler.findings()) == bag(quality_report(consolidate_claims(arrived, registry)))


def test_resume_after_stop(spark, inputs):
    lines, registry = inputs
    out = tempfile.mkdtemp(prefix="resume-")
    want = bag(consolidate_claims(lines, registry))
    partial = S.resume_consolidate(spark, lines, registry, out, files_per_commit=4, stop_after_commits=1)
    got = bag(partial)
    # Every file is wholly present or absent after the stop.
    per_file = collections.Counter((r[0], r[1]) for r in got.elements())
    full = collections.Counter((r[0], r[1]) for r in want.elements())
    assert per_file
    assert all(per_file[f] == full[f] for f in per_file)
    assert 0 < sum(got.values()) <= sum(want.values())
    for _ in range(2):
        final = S.resume_consolidate(spark, lines, registry, out, files_per_commit=4)
    assert bag(final) == want


def test_streamed_tables_may_be_folders_of_files(spark, inputs):
    lines, registry = inputs
    folder = tempfile.mkdtemp(prefix="tables-")
    zipped = io.BytesIO()
    with zipfile.ZipFile(zipped, "w") as archive:
        archive.writestr("a.csv", "x\ny\n")
    archives = spark.createDataFrame(
        [("new.zip", bytearray(zipped.getvalue())), ("seen.zip", bytearray(zipped.getvalue())), ("bad.zip", bytearray(b"no archive"))],
        "path string, content binary")
    tables = {"ledger_lines": lines, "insurer_registry": registry, "landed_archives": archives,
              "ingest_manifest": spark.createDataFrame([("seen.zip",)], "file_name string")}
    for name, table in tables.items():
        table.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = jobs.stream_read_archives(spark, folder).collect()
    assert sorted((r.path, r.member, r.line_no, bytes(r.raw)) for r in got) == [("new.zip", "a.csv", 1, b"x"), ("new.zip", "a.csv", 2, b"y")]
    assert bag(jobs.stream_consolidate(spark, folder)) == bag(consolidate_claims(lines, registry))


def test_archive_stream_without_new_archives(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([("seen.zip", bytearray(b""))], "path string, content binary").write.parquet(
        os.path.join(folder, "landed_archives.parquet"))
    spark.createDataFrame([("seen.zip",)], "file_name string").write.parquet(os.path.join(folder, "ingest_manifest.parquet"))
    assert jobs.stream_read_archives(spark, folder).collect() == []
