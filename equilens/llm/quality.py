"""Text quality from a sparse ensemble of rules.

Shallow trees over text statistics propose rules: each path from a root is a
conjunction such as "few distinct words AND long".  A lasso logistic regression
keeps the useful rules and weighs them.  The result is a single column
expression, so scoring a corpus is one pass without Python.

Edge cases: a null or empty text has statistics of 0 and gets a score like any
other; without labelled rows, or with one class only, the score is the smoothed
share of good rows; repeated rows are scored each; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.mixing import SPACE
from equilens.llm.store import stored
from equilens.session import read_table

# Labelled rows used for a fit, chosen by a hash of their id.
MOST_LABELLED = 20_000
TREES, DEPTH, PENALTY, ITERATIONS = 20, 3, 0.001, 40
GOOD = 0.7


def text_statistics(text: Column, tokens: Column, lines: Column) -> dict[str, Column]:
    """Statistics of a whole text that is given with its words and its lines."""
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "words": F.size(tokens),
        "word_length": chars / F.size(tokens),
        "distinct_words": F.size(F.array_distinct(tokens)) / F.size(tokens),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": chars / F.size(lines),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{Nd}"),
        "marks": share(r"[.,;:?!]"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:?!'\"()-]"),
    }


def with_statistics(text: Column) -> Column:
    """All statistics of a text, as the one element of an array.

    Texts and statistics are bound to lambda variables: as plain columns, a
    filter on a score would compute them again for each use.
    """
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(text.alias("text"), F.split(text, SPACE).alias("tokens"), F.split(text, "\n").alias("lines"))

    def measure(p: Column) -> Column:
        found = text_statistics(p.getField("text"), p.getField("tokens"), p.getField("lines"))
        return F.struct(*[c.cast("double").alias(n) for n, c in found.items()])

    return F.transform(F.array(parts), measure)


@dataclass
class Rule:
    """A conjunction of bounds on statistics: (name, above, value) each."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, statistic: Callable[[str], Column] = F.col) -> Column:
        holds = F.lit(True)
        for name, above, value in self.bounds:
            holds = holds & ((statistic(name) > value) if above else (statistic(name) <= value))
        return holds


@dataclass
class RuleEnsemble:
    intercept: float
    rules: list[Rule] = field(default_factory=list)

    def score(self, text: Column) -> Column:
        """Probability of good quality."""

        def probability(found: Column) -> Column:
            total = F.lit(self.intercept)
            for rule in self.rules:
                total = total + F.when(rule.column(found.getField), rule.weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return F.get(F.transform(with_statistics(text), probability), 0)


def tree_rules(forest, names: list[str]) -> list[Rule]:
    """Every path of every tree that starts at the root, without repeats."""
    found: dict[tuple, Rule] = {}

    def walk(node, bounds: tuple) -> None:
        if bounds:
            found.setdefault(tuple(sorted(bounds)), Rule(bounds))
        if node.subtreeDepth() == 0:
            return
        split = node.split()
        name, value = names[split.featureIndex()], split.threshold()
        walk(node.leftChild(), (*bounds, (name, False, value)))
        walk(node.rightChild(), (*bounds, (name, True, value)))

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), ())
    return list(found.values())


def fit_rules(labelled: DataFrame, names: list[str], seed: int = 17) -> RuleEnsemble:
    """Fit on rows holding the statistics ``names`` and a 0/1 ``quality``."""
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)))
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="quality", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=seed
    ).fit(rows)
    rules = tree_rules(forest, names)
    met = labelled.select(F.col("quality").cast("double").alias("quality"), F.array(*[r.column().cast("double") for r in rules]).alias("met"))
    lasso = LogisticRegression(featuresCol="rules", labelCol="quality", regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=ITERATIONS)
    model = lasso.fit(met.select("quality", array_to_vector("met").alias("rules")))
    kept = [Rule(r.bounds, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w]
    return RuleEnsemble(float(model.intercept), kept)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> RuleEnsemble:
    """Learn from labelled documents outside the held-out quarter."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", F.inline(with_statistics(F.col("text"))))
    return fit_rules(stored(rows, "quality-rows"), rows.columns[1:])


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` and ``predicted`` to the columns of ``docs``."""
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the folder's labels."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
