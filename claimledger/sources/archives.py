"""ZIP archives: reading landed archives on executors and writing deliveries.

Spark has no ZIP codec, so these are the two places where Python runs on the
executors.  Both stream: members are decompressed line by line and emitted in
Arrow batches, and archives are written member by member, so memory per task
stays bounded by the batch size rather than the archive size.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

BATCH_ROWS = 8192


def _archive_lines(batches):
    import pandas as pd

    buf = {"path": [], "member": [], "line_no": [], "raw": [], "error": []}

    def flush():
        out = pd.DataFrame(buf)
        for v in buf.values():
            v.clear()
        return out

    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
                names = [i.filename for i in zf.infolist() if i.filename.lower().endswith(".csv")]
                for name in names:
                    with zf.open(name) as fh:
                        n = 0
                        for line in fh:
                            n += 1
                            buf["path"].append(path)
                            buf["member"].append(name)
                            buf["line_no"].append(n)
                            buf["raw"].append(line[:-1] if line.endswith(b"\n") else line)
                            buf["error"].append(None)
                            if len(buf["path"]) >= BATCH_ROWS:
                                yield flush()
            except Exception as exc:  # an archive that cannot be opened is reported, not fatal
                buf["path"].append(path)
                buf["member"].append(None)
                buf["line_no"].append(None)
                buf["raw"].append(None)
                buf["error"].append(f"{type(exc).__name__}: {exc}")
        if buf["path"]:
            yield flush()
    if buf["path"]:
        yield flush()


def archive_lines_with_errors(archives: DataFrame) -> DataFrame:
    """Lines of the ``.csv`` members of each archive, plus one error row per bad archive.

    Rows with a null ``error`` are lines; others carry the reason an archive
    could not be read.  Each archive is handled by the task that scans it.
    """
    return archives.select("path", "content").mapInPandas(_archive_lines, ARCHIVE_LINE_SCHEMA)


def read_archives(archives: DataFrame):
    """Return ``(lines, failures)`` for a binary-file table of ZIP archives.

    ``lines``: path, member, line_no, raw — split on byte 0x0A with a final
    empty piece dropped.  ``failures``: path, reason.  The shared result is
    cached so both outputs come from one pass over the archives.
    """
    rows = archive_lines_with_errors(archives).persist()
    lines = rows.filter(F.col("error").isNull()).drop("error")
    failures = rows.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return lines, failures


def read_zip_files(spark, path: str) -> DataFrame:
    """Binary-file listing of the ZIP files under ``path`` (any case of the extension)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(path)
    )


def _file_lines(batches):
    import pandas as pd

    for pdf in batches:
        out = {"archive": [], "member": [], "line_no": [], "raw": []}
        for path, content in zip(pdf["path"], pdf["content"]):
            folder, _, name = path.rpartition("/")
            pieces = content.split(b"\n")
            if pieces and pieces[-1] == b"":
                pieces = pieces[:-1]
            for i, line in enumerate(pieces, start=1):
                out["archive"].append(folder)
                out["member"].append(name)
                out["line_no"].append(i)
                out["raw"].append(line)
                if len(out["raw"]) >= BATCH_ROWS:
                    yield pd.DataFrame(out)
                    out = {k: [] for k in out}
        if out["raw"]:
            yield pd.DataFrame(out)


def read_csv_files(spark, path: str) -> DataFrame:
    """Ledger lines ``(archive, member, line_no, raw)`` of the ``*.csv`` files under ``path``.

    Files already extracted from their archives are read recursively as
    bytes and split on 0x0A (a final empty piece dropped), so each file's
    encoding is still decided from all of its lines.  ``archive`` is the
    file's folder and ``member`` its name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .load(path)
        .select("path", "content")
    )
    schema = "archive string, member string, line_no bigint, raw binary"
    return files.mapInPandas(_file_lines, schema)


def _open_output(path: str):
    from pyarrow import fs

    if path.startswith("file:/") and "://" not in path:
        path = path[len("file:"):]  # the short form of a local URI, as Spark and Hadoop write it
    filesystem, p = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    parent = os.path.dirname(p)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    return filesystem, p


def zip_writer(out_dir: str, member_name, header: str, line_of):
    """A ``mapInPandas`` function that writes one ZIP per group key.

    Input batches must be clustered by the ``_group`` column (one task holds
    every row of a group, sorted).  Each archive is written to a temporary
    name unique to the task attempt and then renamed to its stable name, so a
    retried task never leaves a partial or duplicate archive behind.
    Yields one manifest row per archive.
    """

    def run(batches):
        import pandas as pd
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "0-0"
        state = {}

        def close():
            if not state:
                return None
            state["member"].close()
            state["zip"].close()
            state["raw"].close()
            filesystem, final = state["fs"], state["final"]
            try:
                filesystem.delete_file(final)
            except (FileNotFoundError, OSError):
                pass
            filesystem.move(state["tmp"], final)
            row = dict(state["meta"], archive=state["name"], row_count=state["rows"], total_amount=state["total"])
            state.clear()
            return row

        done = []
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                g = rec["_group"]
                if state.get("group") != g:
                    r = close()
                    if r:
                        done.append(r)
                    name = os.path.join(out_dir, f"{g}.zip")
                    filesystem, final = _open_output(name)
                    tmp = f"{final}.tmp-{attempt}"
                    raw = filesystem.open_output_stream(tmp)
                    zf = zipfile.ZipFile(raw, "w", compression=zipfile.ZIP_DEFLATED)
                    member = zf.open(member_name(rec), "w", force_zip64=True)
                    member.write(("\ufeff" + header + "\n").encode("utf-8"))
                    state.update(group=g, fs=filesystem, final=final, tmp=tmp, raw=raw, zip=zf, member=member,
                                 name=name, rows=0, total=0, meta={"year": rec["year"], "quarter": rec["quarter"]})
                state["member"].write((line_of(rec) + "\n").encode("utf-8"))
                state["rows"] += 1
                state["total"] += rec["amount"]
            if done:
                yield pd.DataFrame(done)
                done = []
        r = close()
        if r:
            yield pd.DataFrame([r])

    return run
