"""Documents that a migrated collection lacks or has too many of."""

from pyspark.sql import functions as F

from docframe.plans.migration import check_migration, with_digests

DOCS = "_id string, n int, tags array<string>"


def test_copies_and_nulls_count(spark, scratch):
    source = [("a", 1, ["x"]), ("a", 1, ["x"]), ("b", None, None), ("c", 3, [])]
    target = [("c", 3, None), ("a", 1, ["x"]), ("b", None, None), ("b", None, None)]
    for name, rows in (("s", source), ("t", target)):
        spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/{name}/things.parquet")
    found = check_migration(spark, f"{scratch}/s", f"{scratch}/t", {"db": ("things",)}, f"{scratch}/report").collect()
    assert [tuple(r) for r in found] == [("db", "things", 4, 4, 2, 2, False)]
    missing, unexpected = ({(r["_id"], r["copies"]) for r in spark.read.parquet(f"{scratch}/report/{side}/things").collect()}
                           for side in ("missing", "unexpected"))
    assert missing == {("a", 1), ("c", 1)} and unexpected == {("b", 1), ("c", 1)}
    same = check_migration(spark, f"{scratch}/s", f"{scratch}/s", {"db": ("things",)}).first()
    assert same["identical"] and same["missing"] == 0


def test_only_wanted_documents_are_shuffled(spark, capsys):
    """The bits pick the documents before the join; too few bits lose none."""
    docs = spark.range(2000).select("id", F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    wanted = docs.where("id % 50 = 7").select("digest", F.lit(1).alias("copies"))
    for bits in (1 << 28, 64):
        assert sorted(r["id"] for r in with_digests(docs, wanted, bits).collect()) == list(range(7, 2000, 50))
    with_digests(docs, wanted).explain()
    assert "bitmap_construct_agg" in capsys.readouterr().out.lower()
