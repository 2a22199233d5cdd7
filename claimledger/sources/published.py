"""Published expense files: semicolon CSV folders and ZIP deliveries, and reloading them."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.functions.cleaning import MONEY, amount_plain
from claimledger.operators.columns import positions_by_alias
from claimledger.sources.archives import read_zip_files, zip_writer
from claimledger.sources.records import read_records

# Header of the published five-column expense file, in column order.
PUBLISHED_HEADER = ["CNPJ", "RazaoSocial", "Trimestre", "Ano", "Valor Despesas"]
PUBLISHED_COLUMNS = ["cnpj", "legal_name", "quarter", "year", "amount"]

# Header of the published registry file.
REGISTRY_HEADER = ["CNPJ", "RegistroANS", "RazaoSocial", "UF", "Modalidade"]
REGISTRY_COLUMNS = ["cnpj", "registration_id", "legal_name", "state", "modality"]

# Values are written and read exactly: no white-space trimming on either side.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, columns: list[str], header: list[str], path: str) -> None:
    """Write ``columns`` as ``;``-separated UTF-8 CSV under the given header names."""
    out = df.select(*[F.col(c).cast("string").alias(h) for c, h in zip(columns, header)])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def publish_expenses_csv(expenses: DataFrame, path: str) -> None:
    """The consolidated expenses as the five-column published CSV folder."""
    write_csv(expenses, PUBLISHED_COLUMNS, PUBLISHED_HEADER, path)


def _typed(df: DataFrame) -> DataFrame:
    def whole(c):
        return F.col(c).try_cast("decimal(20,4)").cast("int")

    return df.select(
        F.col("cnpj"),
        F.col("legal_name"),
        whole("quarter").alias("quarter"),
        whole("year").alias("year"),
        amount_plain(F.col("amount")).cast(MONEY).alias("amount"),
    )


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published CSV folder as strings (leading zeros survive), then type it."""
    schema = ", ".join(f"`{c}` string" for c in PUBLISHED_COLUMNS)
    # An unquoted empty field is null and a quoted one ("") the empty string:
    # the null marker is set to a character that never occurs in the data.
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )
    return _typed(raw)


def _csv_field(v) -> str:
    if v is None:
        return ""
    s = str(v) if not isinstance(v, Decimal) else f"{v:.2f}"
    if s == "" or any(ch in s for ch in ';"\r\n'):
        return '"' + s.replace('"', '""') + '"'
    return s


def _csv_line(rec) -> str:
    vals = []
    for c in PUBLISHED_COLUMNS:
        v = rec[c]
        if c in ("quarter", "year") and v is not None and v == v:
            v = int(v)
        elif c in ("quarter", "year"):
            v = None
        vals.append(_csv_field(v))
    return ";".join(vals)


def export_archives(expenses: DataFrame, out_dir: str) -> DataFrame:
    """One ZIP of BOM-prefixed UTF-8 CSV per (year, quarter), written by executors.

    Rows are clustered by period with one shuffle and each task streams its
    periods into archives with stable names (``expenses_<year>_<quarter>.zip``,
    ``null`` for a missing period), so a retry overwrites rather than adds.
    Returns the manifest: year, quarter, archive, row_count, total_amount.
    """
    group = F.concat(
        F.lit("expenses_"),
        F.coalesce(F.col("year").cast("string"), F.lit("null")),
        F.lit("_"),
        F.coalesce(F.col("quarter").cast("string"), F.lit("null")),
    )
    rows = expenses.select(*PUBLISHED_COLUMNS).withColumn("_group", group)
    clustered = rows.repartition("_group").sortWithinPartitions("_group")
    header = ";".join(PUBLISHED_HEADER)
    writer = zip_writer(out_dir, lambda rec: f"{rec['_group']}.csv", header, _csv_line)
    schema = "year int, quarter int, archive string, row_count bigint, total_amount decimal(28,2)"
    return clustered.mapInPandas(writer, schema)


def published_records(archives: DataFrame) -> DataFrame:
    """``read_records`` of the published CSV members of ``archives(path, content)``."""
    aliases = {h.upper(): c for h, c in zip(PUBLISHED_HEADER, PUBLISHED_COLUMNS)}
    return read_records(archives, partial(positions_by_alias, aliases=aliases), PUBLISHED_COLUMNS, every_member=True)


def read_published_zip(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV members of published ZIP files back as typed rows."""
    return _typed(published_records(read_zip_files(spark, path)).filter("reason is null"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (through Spark's Hadoop configuration)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def reload_published(spark: SparkSession, candidates: list[tuple[str, str]]) -> DataFrame:
    """Typed expense rows from the first existing location among ``candidates``.

    Each candidate is ``("csv", folder)`` or ``("zip", folder or file)``.  A
    leading BOM is accepted; a missing input is an error.
    """
    for kind, path in candidates:
        if not path_exists(spark, path):
            continue
        if kind == "zip":
            return read_published_zip(spark, path)
        return read_published_csv(spark, path)
    raise FileNotFoundError(f"no published expense file in {[p for _, p in candidates]}")
