"""Merkle manifest of a dataset: one digest for all of its rows, and a short
proof for each row that it belongs to them.

Rows are leaves.  Within a group (a source, say) they are in key order, and
every 16 neighbours are hashed into a parent until one node is left; the groups'
nodes are joined the same way into the root.  Whoever knows the root can check a
single row against it with the siblings along its path.

A block of 256 neighbours keeps each level of its small tree as one string of
hexadecimal digests.  Digests have a fixed width, so substrings of 16 digests
hash to the parents, and the substrings before and after a node are its
siblings.  The blocks' own roots form the next, 256 times shorter row of nodes.
No task ever holds more than one block of a group, whatever its size.

Edge cases: a null field differs from every text; a group of one row has that
row's leaf as its node; rows without a group form the first group; rows with
equal keys are ordered by their digests, repeated rows are leaves of their own;
columns that aren't named take no part; an empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.llm.store import stored
from equilens.session import read_table

FAN, WIDTH = 16, 64  # nodes hashed into one parent, characters of a digest
BLOCK = FAN * FAN
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(*fields: Column) -> Column:
    """Digest of one row; each field's length stands before its value, so no two
    rows of different fields are hashed alike."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return sha256(F.concat(*[framed(f) for f in fields]))


def positions(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the rows of every ``scope`` from 0 in ``order`` and add the scope's size.

    Rows are range-sorted over all tasks; each task's first number follows from
    the counts of those before it, so a group of any size is spread out.
    """
    ranged = nodes.repartitionByRange("scope", *order).sortWithinPartitions("scope", *order)
    placed = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("_at", 33)
    runs = placed.groupBy("scope", task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    scope = Window.partitionBy("scope")
    before = F.coalesce(F.sum("_rows").over(scope.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = runs.select("scope", "_task", (before - F.col("_first")).alias("_offset"), F.sum("_rows").over(scope).alias("size"))
    numbered = placed.withColumn("_task", task).join(offsets, ["scope", "_task"])
    return numbered.withColumn("position", F.col("_at") + F.col("_offset")).drop("_at", "_task", "_offset")


def parents(level: Column) -> Column:
    """The next level: each run of 16 digests, the last one maybe shorter, becomes its digest."""
    run = FAN * WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: sha256(F.substring(level, at, F.lit(run)))), "")


def siblings(level: Column, node: Column) -> Column:
    """The digests hashed together with the ``node``-th of ``level``: those before and after it."""
    first = F.floor(node / FAN) * FAN
    return F.struct(
        F.substring(level, first * WIDTH + 1, (node - first) * WIDTH).alias("before"),
        F.substring(level, (node + 1) * WIDTH + 1, (first + FAN - 1 - node) * WIDTH).alias("after"),
    )


def climb(nodes: DataFrame, grouped: bool) -> DataFrame:
    """Add ``subroot``, ``root`` and the ``path`` of siblings up to the root.

    ``nodes`` holds scope, position, size, node and ``row``, which is passed on.
    While ``grouped``, the scopes' last nodes are joined into one more tree.
    """
    members = F.array_sort(F.collect_list(F.struct("position", "node", "row")))
    blocks = nodes.groupBy("scope", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.first("size").alias("size"), members.alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.node", ""))
    blocks = blocks.withColumn("level1", F.when(F.col("size") > 1, parents(F.col("level0"))))
    blocks = stored(blocks.withColumn("level2", F.when(F.col("size") > FAN, parents(F.col("level1")))), "manifest-blocks")
    top = F.coalesce("level2", "level1", "level0")
    tops = blocks.select("scope", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("node"), F.struct("scope", "block").alias("row"))
    if (blocks.agg(F.max("block")).first()[0] or 0) > 0:
        above = climb(tops, grouped)
    elif grouped:
        subroots = tops.select(F.lit("").alias("scope"), F.col("scope").alias("name"), "node", "row")
        above = climb(positions(subroots, "name"), False).withColumn("subroot", F.col("node"))
    else:
        above = tops.select("row", F.col("node").alias("subroot"), F.col("node").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    up = blocks.join(above.select("row.*", "subroot", "root", F.col("path").alias("above")), ["scope", "block"])

    def climbed(member: Column) -> Column:
        place = member.position % BLOCK
        inside = F.array(
            F.when(F.col("level1").isNotNull(), siblings(F.col("level0"), place)),
            F.when(F.col("level2").isNotNull(), siblings(F.col("level1"), F.floor(place / FAN))),
        )
        return F.struct(member.row.alias("row"), member.node.alias("node"), F.concat(F.array_compact(inside), F.col("above")).alias("path"))

    return up.select("subroot", "root", F.inline(F.transform("members", climbed)))


def prove(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``leaves``, which hold a digest ``leaf``."""
    scope = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes first
    rows = leaves.select(scope.alias("scope"), F.col(key).alias("key"), F.col("leaf").alias("node"), F.struct(*leaves.columns).alias("row"))
    return climb(positions(stored(rows, "leaves"), "key", "node"), True).select("row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level."""
    return sha256(F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, s: sha256(F.concat(s.before, node, s.after)))



def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, subroot, root and path of every document."""
    docs = read_table(spark, root, "documents")
    return prove(docs.select("doc_id", "source", record_digest(*[F.col(c) for c in FIELDS]).alias("leaf")), "source", "doc_id")
