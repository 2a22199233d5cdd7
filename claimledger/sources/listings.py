"""Crawled directory listings: links, URL resolution and archive discovery.

Pages are rows of ``(crawl_id, page_url, fetched_at, html)``.  Links are
extracted with a regular expression inside the JVM (one row per page in,
one row per link out), and discovery is a join of year links to the pages of
the same crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Root folder of the quarterly ledgers and folder of the registry files on
# the file server.
LEDGER_ROOT = "/dados/contabeis/"
REGISTRY_ROOT = "/dados/operadoras_ativas/"
DEFAULT_REGISTRY_FILE = "Relatorio_cadop.csv"

_VALUE = r"""(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
# Attributes before ``href`` are passed one at a time, so neither a longer
# name such as ``data-href`` nor a ``>`` inside quotes is taken for something else.
_OTHER = r"""(?:[\s/]+[^\s=>"'/]++(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]++))?)*?"""
_ANCHOR_HREF = rf"(?is)<a{_OTHER}[\s/]+href\s*=\s*{_VALUE}"
_COMMENT = r"(?s)<!--.*?-->"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def _href_value(token: Column) -> Column:
    return F.concat(*[F.regexp_extract(token, _ANCHOR_HREF, i) for i in (1, 2, 3)])


def extract_links(pages: DataFrame) -> DataFrame:
    """Every kept ``<a href>`` of each page, in document order, numbered from 1.

    Empty hrefs, ``../`` and hrefs starting with ``?`` are dropped; the value
    is taken exactly as written.  Links inside comments do not count.
    """
    hrefs = F.transform(F.regexp_extract_all(F.regexp_replace("html", _COMMENT, ""), F.lit(_ANCHOR_HREF), 0), _href_value)
    kept = F.filter(
        hrefs, lambda h: (h != F.lit("")) & (h != F.lit("../")) & ~h.startswith("?")
    )
    out = pages.select("crawl_id", "page_url", F.posexplode(kept).alias("_pos", "href"))
    return out.select("crawl_id", "page_url", (F.col("_pos") + 1).cast("int").alias("pos"), "href")


def _remove_dot_segments(path: Column) -> Column:
    segs = F.split(path, "/")
    body = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    start = F.array().cast("array<string>")
    stack = F.aggregate(
        body,
        start,
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    stack = F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
    return F.concat(F.lit("/"), F.array_join(stack, "/"))


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` (a URL whose path ends with ``/``).

    Absolute hrefs are kept as they are; ``//host/...`` keeps the base
    scheme; ``/path`` keeps the base origin; other hrefs are appended to the
    base.  Dot segments are resolved; query and fragment are kept.
    """
    origin = F.regexp_extract(base, _ORIGIN, 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    base_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    href_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    href_rest = F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    base_dir = F.regexp_replace(base_path, r"[^/]*$", "")
    joined = (
        F.when(href_path.startswith("/"), href_path)
        .when(href_path == "", base_path)
        .otherwise(F.concat(F.when(base_dir == "", F.lit("/")).otherwise(base_dir), href_path))
    )
    resolved = F.concat(origin, _remove_dot_segments(joined), href_rest)
    return (
        F.when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .otherwise(resolved)
    )


def resolve_links(links: DataFrame) -> DataFrame:
    """Links with ``url``, the href resolved against its page."""
    return links.withColumn("url", resolve_url(F.col("page_url"), F.col("href")))


def _url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def latest_archives(links: DataFrame, root: str = LEDGER_ROOT, n: int = 3) -> DataFrame:
    """Per crawl, the ``n`` newest quarterly archives, walking year folders newest first.

    Year links are root-page hrefs of four digits with an optional ``/``;
    candidates are year-page hrefs whose lower-cased form ends in ``.zip``
    and contains ``t``, in descending code-point order.
    """
    roots = links.filter(_url_path(F.col("page_url")) == F.lit(root))
    years = roots.filter(F.col("href").rlike(r"^[0-9]{4}/?$")).select(
        "crawl_id",
        F.col("href").alias("year_href"),
        F.concat(F.col("page_url"), F.regexp_replace(F.col("href"), "/$", ""), F.lit("/")).alias("year_url"),
    ).dropDuplicates(["crawl_id", "year_url"])
    files = links.filter(
        F.lower(F.col("href")).endswith(".zip") & F.lower(F.col("href")).contains("t")
    ).select("crawl_id", F.col("page_url").alias("year_url"), F.col("href").alias("file_name"))
    cand = years.join(files, ["crawl_id", "year_url"], "inner")
    w = Window.partitionBy("crawl_id").orderBy(
        F.desc(F.col("year_url").cast("binary")), F.desc(F.col("file_name").cast("binary"))
    )
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "crawl_id",
        F.col("rank").cast("int"),
        "year_href",
        "file_name",
        resolve_url(F.col("year_url"), F.col("file_name")).alias("url"),
    )


def pick_registry_file(links: DataFrame, pages: DataFrame, registry_root: str = REGISTRY_ROOT) -> DataFrame:
    """Per crawl with a registry page: the first registry-looking href, else the default."""
    page = pages.filter(_url_path(F.col("page_url")) == F.lit(registry_root)).select("crawl_id", "page_url").distinct()
    low = F.lower(F.col("href"))
    matches = links.filter(
        (low.contains("csv") | low.contains("zip")) & (low.contains("cadop") | low.contains("relatorio"))
    )
    first = matches.groupBy("crawl_id", "page_url").agg(F.min_by("href", "pos").alias("_file"))
    out = page.join(first, ["crawl_id", "page_url"], "left")
    name = F.coalesce(F.col("_file"), F.lit(DEFAULT_REGISTRY_FILE))
    return out.select(
        "crawl_id",
        name.alias("file_name"),
        resolve_url(F.col("page_url"), name).alias("url"),
        F.col("_file").isNull().alias("fallback"),
    )
