"""The URL filter over stored pages, with their own and with made-up links."""

from pyspark.sql import functions as F

from sentinela.llm.url_filter import judge_pages, page_links, page_verdicts


def made_up_links(pages):
    """From each page to those with the next id and with twice its id; the
    stored pages only link to pages of their own host."""
    targets = F.explode(F.array(F.col("page_id") + 1, F.col("page_id") * 2)).alias("to_id")
    return pages.select(F.col("url").alias("from_url"), targets).join(
        pages.select(F.col("page_id").alias("to_id"), F.col("url").alias("to_url")), "to_id"
    ).select("from_url", "to_url")


def test_verdicts_of_stored_pages(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        pages = spark.read.parquet(f"{root}/pages.parquet")
        rows = judge_pages(pages, page_links(pages).unionByName(made_up_links(pages))).collect()
        assert len(rows) == pages.count()
        assert {r.verdict for r in rows if r.rule is None} == {"allow", "block"}


def test_hosts_without_links_or_blocked_pages_are_allowed(spark, mid_root):
    pages = spark.read.parquet(f"{mid_root}/pages.parquet")
    assert page_links(pages).count() == 0
    rows = page_verdicts(spark, mid_root).collect()
    assert len(rows) == pages.count()
    suspect = {r.host for r in rows if r.rule is not None and r.verdict == "block"}
    clean = [r for r in rows if r.rule is None and r.host not in suspect]
    assert clean and all(r.verdict == "allow" for r in clean)
