"""Toxicity of texts from a factorization machine over hashed terms.

A linear model adds up what each term says alone.  A factorization machine also
learns what two terms say together, such as an insult beside the name of a
group: every term has a short vector, and the product of two vectors weighs
their pair.  All pairs of a text cost no more than its terms do, since their
sum follows from the sum of the vectors.

Terms are the distinct words of the whole text and their beginnings (which catch
inflections and compounds), hashed into a fixed number of buckets.

Edge cases: a null or empty text has no terms and gets the score of the bias
alone; without labelled rows, or with one class only, every score is the
smoothed share of toxic rows; repeated rows are scored each; columns other than
``doc_id`` and ``text`` are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.quality import held_out
from equilens.llm.store import stored
from equilens.session import read_table

BUCKETS = 1 << 16
# The bucket that every text has; its weight is the bias.
EVERYWHERE = 0
BEGINNING = 4  # letters
# Labelled rows used for a fit, chosen by a hash of their id.
MOST_LABELLED = 20_000
# Terms that tell the classes apart by at least so many standard errors are learned.
TELLING = 3.0
FACTORS, EPOCHS, BATCH, RATE, PENALTY = 4, 12, 64, 0.2, 1e-5
TOXIC = 0.3


def terms(text: Column) -> Column:
    """Distinct buckets of a text's words and of their beginnings, after the one that every text has."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+"))
    words = F.filter(words, lambda w: w != "")

    def buckets(of: Column, kind: int) -> Column:
        return F.transform(of, lambda w: F.pmod(F.xxhash64(w, F.lit(kind)), F.lit(BUCKETS)).cast("int"))

    beginnings = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, BEGINNING)))
    return F.array_union(F.array(F.lit(EVERYWHERE)), F.array_union(buckets(words, 0), buckets(beginnings, 1)))


@dataclass
class FactorizationMachine:
    """A weight and a vector per bucket; unlearned buckets hold zeros."""

    weights: np.ndarray
    factors: np.ndarray

    def margins(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds of rows whose terms are ``values[starts[i]:starts[i + 1]]``; no row is empty."""
        vectors = self.factors[values]
        sums, squares = np.add.reduceat(vectors, starts), np.add.reduceat(vectors**2, starts)
        return np.add.reduceat(self.weights[values], starts) + 0.5 * (sums**2 - squares).sum(axis=1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def learn(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 5) -> FactorizationMachine:
    """Fit by stochastic gradient steps that shrink per parameter (AdaGrad)."""
    rng = np.random.default_rng(seed)
    used, numbered = np.unique(np.concatenate(texts), return_inverse=True)
    texts = np.split(numbered, np.cumsum([len(t) for t in texts])[:-1])
    machine = FactorizationMachine(np.zeros(len(used)), rng.normal(0, 0.05, (len(used), FACTORS)))
    machine.weights[0] = math.log((toxic.sum() + 1) / ((1 - toxic).sum() + 1))
    parameters = [machine.weights, *machine.factors.T]
    steps = [np.full(len(used), 1e-6) for _ in parameters]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
            sizes = np.array([len(texts[i]) for i in batch])
            values, starts = np.concatenate([texts[i] for i in batch]), np.cumsum(sizes) - sizes
            error = np.repeat(logistic(machine.margins(values, starts)) - toxic[batch], sizes)
            vectors = machine.factors[values]
            others = np.repeat(np.add.reduceat(vectors, starts), sizes, axis=0) - vectors
            for parameter, step, by in zip(parameters, steps, [1, *others.T], strict=True):
                slope = np.bincount(values, error * by, len(used)) + PENALTY * parameter
                step += slope**2
                parameter -= RATE * slope / np.sqrt(step)
    learned = FactorizationMachine(np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    learned.weights[used], learned.factors[used] = machine.weights, machine.factors
    return learned


def telling_terms(labelled: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Buckets whose share of toxic texts differs clearly from that of clean ones."""
    found = labelled.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = found.agg((F.sum("toxic") + 0.5).alias("t"), (F.sum(1 - F.col("toxic")) + 0.5).alias("c"))
    odds = F.log(F.col("t") / (toxic + 1)) - F.log(F.col("c") / (clean + 1))
    return counts.filter(F.abs(odds) >= TELLING * F.sqrt(1 / F.col("t") + 1 / F.col("c"))).select("term")


def fit_machine(labelled: DataFrame) -> FactorizationMachine:
    """Fit on rows of ``terms`` and a 0/1 ``toxic``; their number must be bounded,
    as the gradient steps follow one another in a single task."""
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    machine = FactorizationMachine(np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    machine.weights[0] = math.log((toxic + 1) / (clean + 1))
    if not toxic or not clean:
        return machine
    telling = np.zeros(BUCKETS, bool)
    telling[[EVERYWHERE, *(r["term"] for r in telling_terms(labelled, toxic, clean).collect())]] = True

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, classes = [], []
        for pdf in batches:
            texts += [t[telling[t]] for t in pdf["terms"]]
            classes.append(pdf["toxic"].to_numpy(np.float64))
        if texts:
            found = learn(texts, np.concatenate(classes))
            used = np.flatnonzero(telling)
            yield pd.DataFrame({"term": used, "weight": found.weights[used], "factors": list(found.factors[used])})

    learned = labelled.coalesce(1).mapInPandas(fit, "term int, weight double, factors array<double>").toPandas()
    machine.weights[learned["term"]] = learned["weight"]
    machine.factors[learned["term"]] = np.stack(learned["factors"].to_list())
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> FactorizationMachine:
    """Learn from labelled documents outside the held-out quarter."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", terms(F.col("text")).alias("terms"))
    return fit_machine(stored(rows, "toxicity-rows"))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and the probability ``score`` of being toxic, for every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("terms")
            sizes = found.value_lengths().to_numpy()
            margins = model.margins(found.flatten().to_numpy(), np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(logistic(margins))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", terms(F.col("text")).alias("terms")).mapInArrow(score, f"doc_id {kind}, score double")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the folder's labels."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
