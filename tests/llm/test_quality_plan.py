"""The quality operator's plan, and what sites add to a text's own evidence."""

from pyspark.sql import functions as F
from rows import SCHEMA, documents

from sparklots.llm.quality import KEEP_FROM, shrinkage, site_prior, site_sums, with_quality


def test_a_filter_on_quality_judges_each_text_once(spark):
    table = spark.createDataFrame(documents(), SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    kept = with_quality(table, labels).where(f"quality >= {KEEP_FROM}")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def sites(spark, rows):
    """Made-up evidence by host and path: the sums of each site, and how they are drawn to the mean."""
    sums = site_sums(spark.createDataFrame(rows, "host string, path string, evidence double"))
    hosts = sums.groupBy("host").agg(F.first("host_good").alias("host_good"), F.first("host_n").alias("host_n"))
    return sums, shrinkage(hosts)


def test_hosts_of_one_page_get_the_global_share(spark):
    rows = [(f"h{i}", "/", 5.0 if i % 4 else -5.0) for i in range(400)]
    sums, (mean, strength) = sites(spark, rows)
    own = F.col("good")  # each site's only page
    priors = sums.select(site_prior(own, F.struct(*sums.columns), mean, strength).alias("prior")).collect()
    assert abs(mean - 0.75) < 0.01
    assert all(abs(row.prior - mean) < 1e-3 for row in priors)


def test_large_hosts_keep_their_own_share_and_a_page_is_no_part_of_it(spark):
    rows = [(f"h{i % 10}", "/", 9.0 if i % 10 < 5 else -9.0) for i in range(1000)]
    rows.append(("h0", "/new", -9.0))
    sums, (mean, strength) = sites(spark, rows)
    assert strength < 2
    own = F.when(F.col("path") == "/new", F.col("good")).otherwise(F.col("good") / F.col("n"))
    prior = site_prior(own, F.struct(*sums.columns), mean, strength)
    found = {(r.host, r.path): r.prior for r in sums.select("host", "path", prior.alias("prior")).collect()}
    assert found["h1", "/"] > 0.97 and found["h7", "/"] < 0.03
    assert found["h0", "/new"] > 0.97  # by the host's other pages, in spite of its own text
