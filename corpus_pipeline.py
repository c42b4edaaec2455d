"""Prepare a corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, root) and works on what the stage before kept.
``root`` is the folder with the tables; only the first stage reads from it (the
quality labels).  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.llm.mixing import mix_sources
from equilens.llm.near_texts import link_texts
from equilens.llm.packing import pack_documents
from equilens.llm.encoding import read_tokenizer
from equilens.llm.quality import fit_quality, score_quality
from equilens.llm.store import stored
from equilens.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).filter("predicted = 1").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Repeated rows stay once.  An id that several texts share goes only if all of
    them are copies; rows without an id stay.
    """
    is_copy = F.every(F.col("doc_id") != F.col("component_id")).alias("is_copy")
    copies = link_texts(docs).groupBy("doc_id").agg(is_copy).filter("is_copy").select("doc_id")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc"))
    before = F.lag("text_hash").over(Window.partitionBy("doc_id").orderBy("text_hash"))
    once = rows.withColumn("before", before).filter("NOT text_hash <=> before")
    return once.join(copies, "doc_id", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut sources so that each has its target share."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of full length."""
    return pack_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [("quality", keep_good), ("near_duplicates", keep_distinct), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name}")
    return docs
