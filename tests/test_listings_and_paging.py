"""Discovery from listing pages and search paging, on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F
from claimledger.sources.listings import extract_links, latest_archives, pick_registry_file, resolve_url

ROOT = "https://files.example.org/dados/contabeis/"
REG = "https://files.example.org/dados/operadoras_ativas/"


def page(crawl, url, hrefs):
    html = "".join(f'<tr><td><a href="{h}">{h}</a></td></tr>' for h in hrefs)
    return (crawl, url, dt.datetime(2024, 1, 1), f"<html><body><table>{html}</table></body></html>")


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "crawl_id bigint, page_url string, fetched_at timestamp, html string")


def test_latest_archives_walks_years_newest_first(spark):
    # Made-up directory listings of one crawl.
    pages = pages_df(spark, [
        page(1, ROOT, ["../", "?C=N;O=D", "2023/", "2024/", "docs/", ""]),
        page(1, ROOT + "2024/", ["1T2024.zip", "2T2024.zip", "notes.txt"]),
        page(1, ROOT + "2023/", ["3T2023.zip", "4T2023.zip"]),
    ])
    links = extract_links(pages)
    root_links = [r.href for r in links.filter(F.col("page_url") == ROOT).orderBy("pos").collect()]
    assert root_links == ["2023/", "2024/", "docs/"]
    got = [(r.rank, r.file_name, r.url) for r in latest_archives(links).orderBy("rank").collect()]
    assert got == [
        (1, "2T2024.zip", ROOT + "2024/2T2024.zip"),
        (2, "1T2024.zip", ROOT + "2024/1T2024.zip"),
        (3, "4T2023.zip", ROOT + "2023/4T2023.zip"),
    ]


def test_pick_registry_file_first_match_and_fallback(spark):
    pages = pages_df(spark, [
        page(1, REG, ["dicionario.ods", "Relatorio_a.csv", "cadop_b.zip"]),
        page(2, REG, ["dicionario.ods"]),
    ])
    got = {r.crawl_id: (r.file_name, r.url, r.fallback) for r in pick_registry_file(extract_links(pages), pages).collect()}
    assert got == {1: ("Relatorio_a.csv", REG + "Relatorio_a.csv", False), 2: ("Relatorio_cadop.csv", REG + "Relatorio_cadop.csv", True)}


def test_resolve_url_forms(spark):
    base = "https://h.example/a/b/"
    cases = {
        "x.zip": "https://h.example/a/b/x.zip",
        "../x.zip": "https://h.example/a/x.zip",
        "./c/../x.zip": "https://h.example/a/b/x.zip",
        "/root/x.zip": "https://h.example/root/x.zip",
        "//other.example/y": "https://other.example/y",
        "http://z.example/q?x=1": "http://z.example/q?x=1",
        "x.zip?a=1#f": "https://h.example/a/b/x.zip?a=1#f",
        "..": "https://h.example/a/",
    }
    df = spark.createDataFrame([(h,) for h in cases], "href string")
    got = {r.href: r.url for r in df.select("href", resolve_url(F.lit(base), F.col("href")).alias("url")).collect()}
    assert got == cases
