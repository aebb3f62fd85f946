"""Token ids of documents as compressed binary files that give quick access to one document.

``write_tokens`` makes a folder of three Parquet tables:

* ``blocks``: the documents in ascending order of their ids, some
  64 KB to a row. ``data`` joins one zstandard frame per document, which holds its
  token ids as little-endian unsigned 32-bit integers. ``doc_ids``,
  ``offsets`` (of the frames, and the end of the last) and ``starts`` (ids
  before each document in this file) are the index, ``first`` and ``last``
  the ends of its range.
* ``files``: the token ids before each file.
* ``dictionary``: the dictionary that all frames share, and its hash, which every block repeats.
"""

import functools
import hashlib
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The id after each document's last token.
END = 2
#: Compressed bytes in a block, about. To get at a document, its whole block is read.
BLOCK_BYTES = 1 << 16
#: The dictionary is trained on a draw of documents, without those of more characters: it helps short ones.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 10_000
DICTIONARY_BYTES = 1 << 16
#: Words whose ids a process keeps at hand.
KEPT_WORDS = 1 << 19

SPACE = "\t-\r\x85 \xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Pieces that a byte-level tokenizer never merges across: letters or other characters with the
#: space before them, and white space up to the one before a word.
PIECES = re.compile(f" ?[{LETTERS}]++(?![^\\x00-\\x7f])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


class Encoder(dict):
    """The serialized token ids of pieces of text, by a byte-level tokenizer."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) < KEPT_WORDS:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text and the end; a NULL text is empty."""
        return b"".join(map(self.__getitem__, PIECES.findall(text or ""))) + np.uint32(END).tobytes()


@functools.lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder that a worker process keeps, with the words in it, from task to task."""
    return Encoder(tokenizer)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary of the ids of some short documents; empty if there are too few to learn from."""
    draw = F.xxhash64("doc_id")
    drawn = docs.where("doc_id IS NOT NULL").select(draw.alias("draw")).orderBy("draw").limit(SAMPLE_DOCS)
    last = drawn.agg(F.max("draw")).first()[0]
    short = docs.where((draw <= F.lit(last)) & F.length("text").between(1, SAMPLE_CHARS))
    rows = short.limit(SAMPLE_DOCS).collect()  # the limit matters only where many rows share an id
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [encoder(tokenizer).encode(r.text) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode ``doc_id`` and ``text`` of all ``docs`` into a new folder ``path``.

    ``tokenizer`` is a file of the tokenizers library with a byte-level
    model, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``
    names; the driver reads it and sends it along. NULL and empty texts have
    the end alone. Rows without an id come last, and rows that share one lie
    in the order of their texts' hashes.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    docs = docs.select("doc_id", "text")
    trained = train_dictionary(docs, model)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "hash string, dictionary binary").write.parquet(f"{path}/dictionary")

    def blocks(batches):
        known = encoder(model)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        file, start = TaskContext.get().partitionId(), 0
        ids, frames, starts, size, kind = [], [], [], 0, None

        def block():
            ends = np.cumsum([0, *map(len, frames)])
            columns = {
                "file": pa.array([file], pa.int32()),
                "first": pa.array([ids[0]], kind),
                "last": pa.array([ids[-1]], kind),
                "dictionary": pa.array([name]),
                "doc_ids": pa.array([ids], pa.list_(kind)),
                "offsets": pa.array([ends]),
                "starts": pa.array([[*starts, start]], pa.list_(pa.int64())),
                "data": pa.array([b"".join(frames)]),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for i in range(0, len(batch), 100):
                rows = batch.slice(i, 100)
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                    tokens = known.encode(text)
                    ids.append(doc_id)
                    starts.append(start)
                    frames.append(compressor.compress(tokens))
                    size, start = size + len(frames[-1]), start + len(tokens) // 4
                    if size >= BLOCK_BYTES:
                        yield block()
                        ids, frames, starts, size = [], [], [], 0
        if ids:
            yield block()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = (
        f"file int, first {id_type}, last {id_type}, dictionary string, doc_ids array<{id_type}>, "
        "offsets array<bigint>, starts array<bigint>, data binary"
    )
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, columns).write.parquet(f"{path}/blocks")

    sizes = spark.read.parquet(f"{path}/blocks").groupBy("file").agg(F.max(F.element_at("starts", -1)).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str, doc_id=None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``tokens`` of the documents that ``write_tokens`` put into ``path``.

    ``start`` counts the ids of all documents before this one; ``tokens`` are
    its ids and the end, as little-endian unsigned 32-bit integers. With
    ``doc_id``, only blocks that can hold this document are read, and only its frame is unpacked.
    """
    trained = spark.read.parquet(f"{path}/dictionary").first().dictionary

    @F.pandas_udf("binary")
    def unpacked(frames: pd.Series) -> pd.Series:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        return frames.map(unpack.decompress)

    blocks = spark.read.parquet(f"{path}/blocks")
    places = F.sequence(F.lit(1), F.size("doc_ids"))
    if doc_id is not None:
        blocks = blocks.where((F.col("first") <= doc_id) & (F.coalesce("last", F.lit(doc_id)) >= doc_id))
        places = F.filter(places, lambda i: F.element_at("doc_ids", i) == doc_id)
    offset = lambda i: F.element_at("offsets", i).cast("int")
    frame = lambda i: F.struct(
        F.element_at("doc_ids", i).alias("doc_id"),
        F.element_at("starts", i).alias("start"),
        F.substring("data", offset(i) + 1, offset(i + 1) - offset(i)).alias("frame"),
    )
    frames = blocks.select("file", F.inline(F.transform(places, frame)))
    frames = frames.join(spark.read.parquet(f"{path}/files"), "file")
    found = frames.select("doc_id", (F.col("before") + F.col("start")).alias("start"), unpacked("frame").alias("tokens"))
    return found.select("doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), "tokens")
