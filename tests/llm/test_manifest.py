"""The Merkle manifest against a tree built from lists."""

import hashlib

from pyspark.sql import functions as F

from equilens.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string, position int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The last node, and every first node's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append(("".join(nodes[i // 16 * 16 : i]), "".join(nodes[i + 1 : i // 16 * 16 + 16])))
        at = [i // 16 for i in at]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_proofs_equal_a_plain_tree(spark):
    # Sizes around full runs and full blocks; a repeated row, a null group and null texts.
    sizes = {None: 1, "é": 17, "Z": 16, "a": 257, "b": 4113} | {f"c{i}": 2 for i in range(15)}
    rows = [(i * 7, source, None if i % 5 == 0 else f"text {i}", "clash", 1) for source, n in sizes.items() for i in range(n)]
    rows.append(rows[30])
    leaves = spark.createDataFrame(rows, SCHEMA).repartition(6)
    leaves = leaves.drop("root", "position").withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proven = manifest.prove(leaves, "source", "doc_id")
    got = sorted(tuple(r) for r in proven.select("source", "doc_id", "leaf", "subroot", "root", F.to_json("path"), manifest.folded(F.col("leaf"), F.col("path"))).collect() if r[0])

    def framed(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id, digest(framed(doc_id), framed(source), framed(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in sorted(groups[s])]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    want = []
    for source, top in zip(names, tops, strict=True):
        for (doc_id, leaf), path in zip(sorted(groups[source]), trees[source][1], strict=True):
            steps = ",".join(f'{{"before":"{b}","after":"{a}"}}' for b, a in path + top)
            want.append((source, doc_id, leaf, trees[source][0], root, f"[{steps}]", root))
    assert got == sorted(w for w in want if w[0])
    assert proven.filter("source IS NULL").select("leaf", "subroot").first() == (trees[None][0],) * 2


def test_a_changed_row_does_not_fit(spark):
    leaves = spark.range(40).select("id", F.lit("s").alias("source"), manifest.record_digest(F.col("id")).alias("leaf"))
    wrong = manifest.folded(manifest.record_digest(F.col("id") + 1), F.col("path"))
    assert manifest.prove(leaves, "source", "id").filter(wrong == F.col("root")).count() == 0


def test_one_row_and_no_rows(spark):
    leaves = spark.range(1).select("id", F.lit(None).cast("string").alias("source"), manifest.record_digest(F.lit(None)).alias("leaf"))
    (row,) = manifest.prove(leaves, "source", "id").select("leaf", "root", manifest.proof_digest(F.col("path"))).collect()
    assert row[0] == row[1] == digest("-")
    assert row[2] == digest("")
    assert manifest.prove(leaves.limit(0), "source", "id").count() == 0
