"""Scores of documents whose labels were kept from training; sites' priors and their shrinkage."""

from pyspark.sql import functions as F

from docframe.llm.site_quality import good_labels, shrinkage, site_posteriors


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = site_posteriors(docs, good_labels(labels).where(~held)).join(labels.where(held), "doc_id") \
        .withColumn("kept", (F.col("score") >= 0.5).cast("int"))
    kept = {(r[0], r[1]): r[2] for r in scores.groupBy("quality", "toxic").agg(F.avg("kept")).collect()}
    assert kept[1, 0] > 0.98 and kept[0, 0] < 0.05 and kept[0, 1] < 0.05 and kept[1, 1] < 0.5


def test_sites_move_documents_with_weak_evidence(spark):
    """Made-up texts: ``fine`` and ``poor`` words, and neutral texts on a good and on a bad site."""
    rows, labels = [], []
    for i in range(400):
        good = i % 2 == 0
        rows.append((i, ("fine words here " if good else "poor junk there ") + f"w{i % 7}", "good.org" if good else "bad.org", None))
        labels.append((i, int(good)))
    rows += [(1000, "w1 w2 w3", "good.org", None), (1001, "w1 w2 w3", "bad.org", None), (1002, "w1 w2 w3", "new.org", "x"), (1003, None, None, None), (1003, None, None, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, lang string, score int")
    marks = spark.createDataFrame(labels, "doc_id long, good int")
    found = {r["doc_id"]: r for r in site_posteriors(docs, marks).collect()}
    assert found[1000]["score"] > 0.8 > found[1002]["score"] > 0.2 > found[1001]["score"]
    assert found[1000]["evidence"] == found[1001]["evidence"] and 0 < found[1003]["score"] < 1
    assert all((r["score"] >= 0.5) == bool(i % 2 == 0) for i, r in found.items() if i < 400)
    assert site_posteriors(docs, marks).count() == len(rows)
    assert {r["score"] for r in site_posteriors(docs, marks.where("good = 1")).collect()} == {0.5}
    assert site_posteriors(docs.limit(0), marks).count() == 0


def test_shrinkage_follows_the_variance_between_groups(spark):
    alike = [(100, 50.0 + i % 2, 30.0, 0.5) for i in range(20)]
    apart = [(100, 90.0 if i % 2 else 10.0, 82.0 if i % 2 else 2.0, 0.5) for i in range(20)]
    strength = [shrinkage(spark.createDataFrame(g, "n long, s double, ss double, above double"), "above") for g in (alike, apart)]
    assert strength[0] > 1000 and strength[1] < 2
