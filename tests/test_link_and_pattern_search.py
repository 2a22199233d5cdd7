"""Links in awkward markup, and registry searches by pattern."""
from claimledger.sources.listings import extract_links


def test_links_in_awkward_markup(spark):
    html = """<a data-href="no.zip" href="a.zip">a</a> <A title="x > y" HREF='b.zip'>b</A> <!-- <a href="gone.zip"> -->
        <a\nclass=x href=c.zip>c</a> <a name="href">no</a> <abbr href="d.zip">no</abbr> <a data-href="e.zip">no</a> <a href="">no</a>"""
    pages = spark.createDataFrame([(1, "http://h/", html), (1, "http://n/", None)], "crawl_id long, page_url string, html string")
    assert [(r.pos, r.href) for r in extract_links(pages).collect()] == [(1, "a.zip"), (2, "b.zip"), (3, "c.zip")]
