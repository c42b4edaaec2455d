"""Token ids in ORC files that can be read in parallel and pruned by document.

Documents are range-partitioned by id, so every file, stripe and row group
covers a narrow range of ids.  ORC stores the ids run-length encoded, with row
indexes and a Bloom filter on ``doc_id``: a lookup reads only the stripes that
may hold the document, and a full read spreads over all stripes.

Edge cases: a null or empty text has only its end token; null ids come first;
repeated ids keep one row each, ordered by text; an empty table writes no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.llm.encoding import encoder, read_tokenizer, slices
from equilens.llm.packing import token_checksums
from equilens.llm.store import stored
from equilens.session import read_table, scratch_path

ROWS = "doc_id long, row long, tokens array<int>"
LAYOUT = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode ``text`` of every document and write the ids in order of ``doc_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder(tokenizer).encode(part["text"].to_pylist())
                ends = np.cumsum(counts)
                values = np.insert(ids, ends, end_id).astype(np.int32)
                offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([part["doc_id"], rows, tokens], names=["doc_id", "row", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, ROWS).write.options(**LAYOUT).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored documents; ``doc_ids`` prunes files, stripes and row groups."""
    rows = spark.read.schema(ROWS).orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(doc_ids))


def document_positions(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the sequence of all stored ids, with its checksum."""
    # Files are numbered in order of their id range.
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    rows = stored(token_checksums(read_token_files(spark, path).withColumn("file", file)), "token-checksums")
    totals = rows.groupBy("file").agg(F.sum("length").alias("file_tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    earlier = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("file_start") + F.coalesce(F.sum("length").over(earlier), F.lit(0))
    return rows.join(totals, "file").select("doc_id", start.alias("start"), F.col("length").alias("n_tokens"), "ids_crc32")


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` and return what the files hold per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), read_tokenizer(os.path.join(folder, "word_bpe_49k.json")), path)
    return document_positions(spark, path)
