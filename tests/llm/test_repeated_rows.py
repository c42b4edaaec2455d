"""Rows that repeat, share an id or have none, and columns with clashing names."""

from pyspark.sql import functions as F

from equilens.llm.mixing import mix_sources, mixing_plan, word_count

SCHEMA = "doc_id long, source string, text string, size string, doc string, text_hash string"


def made_up(spark, rows):
    """Made-up documents with columns named like the operators' own."""
    return spark.createDataFrame([(*r, "s", "d", "h") for r in rows], SCHEMA).repartition(3)


def test_mix_reads_repeated_rows_as_often_as_planned(spark):
    rows = [(i, "ab"[i % 2], f"word{i} " * (i + 1)) for i in range(30)]
    rows += [rows[4]] * 3 + [(4, "a", "another text"), (None, "a", "no id"), (None, "a", "none either"), (7, None, None)]
    docs = made_up(spark, rows)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.select("size", "doc", "text_hash").distinct().collect() == [("s", "d", "h")]
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    planned = mixing_plan(docs).select("source", F.explode("copies").alias("c")).groupBy("source").agg(F.sum("c.words").alias("n"))
    assert got == {r["source"]: r["n"] for r in planned.collect()}


def test_distinct_stage_keeps_repeated_rows_once(spark):
    from corpus_pipeline import keep_distinct

    text = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, "a", text), (1, "a", text), (2, "b", text + " end"), (3, "a", other), (3, "a", text), (4, "a", ""), (5, "a", None)]
    kept = keep_distinct(spark, made_up(spark, rows), "")
    assert kept.columns[:3] == ["doc_id", "source", "text"] and kept.filter("doc = 'd' AND text_hash = 'h'").count() == 5
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == sorted([(1, text), (3, other), (3, text), (4, ""), (5, "")])
