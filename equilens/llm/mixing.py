"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order.  A document's virtual
finish time is the number of words its source has handed out by then, divided
by the source's target.  Reading all queues in order of that time keeps every
source at its share throughout, and because the targets add up to the budget,
the budget is used up at time 1 for all sources at once.

Edge cases: a null text has no words; documents without words stay in the plan
and are taken with 0 words; a null source is a source of its own; repeated rows
count each; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.llm.store import stored
from equilens.session import read_table

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# No source, and no document, is read more often than this.
MOST_REPEATS = 3
# A source's queue is cut into so many runs, so that a large source is summed
# in many tasks (its runs) and only the runs' totals are added up in one.
QUEUE_RUNS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words per source from (source, source_size).

    The budget is the sum of all sizes.  A source's target is its weight's share
    of it, but at most ``most`` times its size; what is cut off goes to the
    others by weight, until none is above.  That fixed point is one common rate:
    each target is min(weight x rate, most x size).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in order of limit / weight.  The rate is what the
    # first source that stays below its limit gets per unit of weight.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rates = ranked.withColumn(
        "rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    )
    below = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rate"))
    common = rates.withColumn("first", F.min(below).over(everything))
    return common.select(
        "source", "source_size", F.coalesce(F.least(F.col("first.rate") * F.col("weight"), "limit"), "limit").alias("target")
    )


def row_hash() -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64("doc_id", "source", "text")


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Per document: size, source_size, target and ``copies``.

    ``copies`` holds, for each time the document is read, its virtual finish
    time and the words taken; only a source's last document may be cut short.
    """
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    queue = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_hash().alias("row"), shuffled.alias("place")).withColumn(
            "run", F.shiftrightunsigned("place", 52).cast("int")
        ),
        "mix-sizes",
    )
    runs = queue.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("source").orderBy(F.col("run")).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("run_start", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)))
    targets = source_targets(queue.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    r, t = runs.alias("r"), targets.alias("t")
    starts = r.join(t, F.expr("r.source <=> t.source")).select("r.source", "run", "run_start", "source_size", "target").alias("s")
    q = queue.alias("q")
    placed = q.join(starts, F.expr("q.source <=> s.source AND q.run = s.run")).select(
        "doc_id", "q.source", "size", "row", "place", "q.run", "run_start", "source_size", "target"
    )
    within = Window.partitionBy("source", "run").orderBy("place", "doc_id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("finish", F.col("run_start") + F.sum("size").over(within))

    def copy(repeat: Column) -> Column:
        finish = F.col("finish") + repeat * F.col("source_size")
        words = F.least(F.col("size"), F.floor(F.col("target")) - (finish - F.col("size")))
        return F.struct(F.try_divide(finish.cast("double"), F.col("target")).alias("virtual_finish"), F.greatest(words, F.lit(0)).cast("long").alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), copy), lambda c: c.words > 0)
    return placed.select("doc_id", "source", "row", "size", "source_size", "target", copies.alias("copies"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to and including its ``n``-th word, with its white space."""
    lead = F.regexp_extract(text, f"^{SPACE}", 0)
    body = F.substring(text, F.length(lead) + 1, F.length(text))
    rest = F.element_at(F.split(body, SPACE, (n + 1).cast("int")), -1)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(rest)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """The mixed corpus in reading order, with the columns of ``docs``.

    A document appears as often as it is read.  Each source's last document is
    cut after the words that still fit its target.
    """
    plan = mixing_plan(docs, weights, most, seed)
    key = F.coalesce("doc_id", F.lit(0)).alias("id")
    reads = plan.select(key, "row", "size", F.explode("copies").alias("copy"))
    # Of equal rows, one stands for all: the plan reads it as often as all of them together.
    equal = Window.partitionBy("id", "row").orderBy("id")
    rows = docs.select(key, row_hash().alias("row"), F.struct("*").alias("doc")).withColumn("before", F.lag("row").over(equal))
    joined = rows.filter("before IS NULL").join(reads, ["id", "row"])
    text = F.when(F.col("copy.words") < F.col("size"), first_words(F.col("doc.text"), F.col("copy.words"))).otherwise(F.col("doc.text"))
    ordered = joined.select(F.col("doc").withField("text", text).alias("doc"), "copy.virtual_finish", "id", "row").orderBy("virtual_finish", "id", "row")
    return ordered.select("doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all ``documents`` takes."""
    plan = mixing_plan(read_table(spark, root, "documents"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c.words)
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")
