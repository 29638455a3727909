"""Token ids of a corpus as ORC files, for training jobs that read stripes in parallel.

Rows are in ascending order of document id over all files. ORC keeps the ids with run-length
integer encoding. Its row indexes and a Bloom filter on `doc_id` let a reader that wants some
documents skip files, stripes and row groups from metadata alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stmtvault.llm.pieces import PieceIds, Pieces
from stmtvault.llm.words import chunks

SCHEMA = "doc_id long, n_tokens long, ids array<int>"
STRIPE_BYTES = 32 << 20
ROWS_PER_INDEX = 1000


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _loaded(name: str) -> PieceIds:
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_file(SparkFiles.get(name)).model, _byte_letters()
    return PieceIds(lambda pieces: [[t.id for t in model.tokenize(p.decode("latin-1").translate(letters))] for p in pieces])


def _encoded(name: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _loaded(name)
        for part in chunks(batches):
            ids, first = known.of(Pieces(part.column("text")))
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))],
                names=["doc_id", "n_tokens", "ids"],
            )

    return run


def batch_encoder(spark: SparkSession, tokenizer_path: str, end_id: int) -> Callable:
    """A function for `mapInArrow` that turns (doc_id, text) into (doc_id, n_tokens, ids); see `write_token_files`."""
    spark.sparkContext.addFile(tokenizer_path)
    return _encoded(tokenizer_path.rsplit("/", 1)[-1], end_id)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode every whole text with a byte-level BPE tokenizer file, add `end_id`, and write the ids to `path`.

    A null or empty text has the end id alone. Special tokens are ordinary text.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(_encoded(tokenizer_path.rsplit("/", 1)[-1], end_id), SCHEMA)
    writer = rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES)
    writer.option("orc.row.index.stride", ROWS_PER_INDEX).option("compression", "zstd").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("ids")
        at = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
        ids = column.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        sizes = pa.array(np.diff(at), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("doc_id"), sizes, pa.array(sums, pa.int64())], names=["file", "doc_id", "n_tokens", "ids_crc32"]
        )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: where its ids start in the whole corpus, how many there are, and their CRC-32."""
    rows = read_token_files(spark, path).select(F.col("_metadata.file_path").alias("file"), "doc_id", "ids")
    rows = rows.mapInArrow(_checksums, "file string, doc_id long, n_tokens long, ids_crc32 long")
    sizes = read_token_files(spark, path).select(F.col("_metadata.file_path").alias("file"), "doc_id", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("low"))
    files = files.select("file", F.coalesce(F.sum("total").over(before.orderBy("low", "file")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("file").orderBy("doc_id")), F.lit(0))
    return rows.withColumn("inside", inside).join(files, "file").select(
        "doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
