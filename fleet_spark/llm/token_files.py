"""Token ids in binary files: fixed-width bit packing with blocks for random access.

A file set is a Parquet folder of blocks. Each block holds the ids of some documents, every id in
the fewest bits that can number the vocabulary, back to back in document order. Beside the packed
ids stand the documents' keys and id counts, the block's place in its partition, and the number of
ids before it there, so any document can be found and unpacked without reading the others.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_spark.llm.text import utf8
from fleet_spark.session import scratch_path

TEXTS_AT_ONCE = 1 << 20  # bytes tokenized at a time
KNOWN_PIECES = 1 << 20  # pieces of text whose ids a task remembers

#: Bytes that surely begin a visible character: no control characters and no first bytes of Unicode's other spaces.
OPENS_WORD = np.arange(256) > 0x20
OPENS_WORD[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
ENDS_WORD = np.isin(np.arange(256), list(string.punctuation.encode() + b"\n"))

SCHEMA = "part long, block long, before long, bits int, keys array<long>, counts array<long>, ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids back to back, each in ``bits`` bits, highest bit first."""
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` on; only the bytes that hold them are read."""
    first, last = start * bits // 8, -(-(start + count) * bits // 8)
    flat = np.unpackbits(np.frombuffer(packed, np.uint8)[first:last])[start * bits - 8 * first :][: count * bits]
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = flat.reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


class Encoder:
    """Ids of whole texts, each followed by ``end``.

    A byte-level tokenizer never joins what stands on both sides of the start of the last space before a
    word, nor a letter with the punctuation or line end after it. So a text's ids are those of its pieces,
    cut at those places, and every distinct piece is given to the tokenizer once. Other tokenizers get
    whole texts.
    """

    def __init__(self, model: str, end: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(model)
        first = parts.get("pre_tokenizer") or {}
        self.by_piece = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not (first["add_prefix_space"] or parts.get("normalizer"))
        self.ends_word = ENDS_WORD.copy()
        for token in parts.get("added_tokens", []):  # these are found in texts as they stand, so they stay in one piece
            self.ends_word[list(token["content"].encode())] = False
        self.tokenizer, self.end = Tokenizer.from_str(model), end
        self.bits = max(int(max(self.tokenizer.get_vocab_size() - 1, end)).bit_length(), 1)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that begin with a space
        self.spaced[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        self.clear()

    def clear(self) -> None:
        self.known = {}
        self.ids, self.starts = array("I", [self.end]), array("q", [0, 1])

    def pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts end to end, and how many end with or before each text."""
        data, offsets = utf8(texts)
        cut = np.zeros(len(data) + 1, bool)
        if self.by_piece:
            cut[: max(len(data) - 1, 0)] = (data[:-1] == 32) & OPENS_WORD[data[1:]]
            cut[offsets[1:] - 1] = False  # what follows there is another text
            cut[1:-1] |= LETTER[data[:-1]] & self.ends_word[data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode(), np.searchsorted(edges, offsets[1:])

    def learn(self, new: list[str]) -> None:
        """Remembers the ids of new pieces. Those with one space, at their start, are encoded as one text, which the spaces divide."""
        joined = [p for p in new if self.by_piece and p[0] == " " and p.count(" ") == 1 and not p[-1].isspace()]
        if joined:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, np.uint32)
            starts = np.append(np.flatnonzero(self.spaced[ids]), len(ids))[1:] + len(self.ids)
            self.known.update(zip(joined, range(len(self.starts) - 1, len(self.starts) + len(joined) - 1)))
            self.ids.frombytes(ids.tobytes())
            self.starts.frombytes(starts.astype(np.int64).tobytes())
        others = [p for p in new if p not in self.known]
        for piece, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = len(self.starts) - 1
            self.ids.extend(e.ids)
            self.starts.append(len(self.ids))

    def __call__(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end and the number of each one's."""
        if len(self.starts) > KNOWN_PIECES:
            self.clear()
        pieces, last = self.pieces(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([p for p in distinct if p not in self.known])
        rows = np.fromiter(map(self.known.get, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        rows = np.insert(rows, last, 0)
        ids, starts = np.array(self.ids, np.uint32), np.array(self.starts)
        size = starts[rows + 1] - starts[rows]
        ends = np.cumsum(size)
        flat = ids[np.arange(ends[-1]) + np.repeat(starts[rows] - ends + size, size)]
        return flat, np.diff(ends[last + np.arange(len(last))], prepend=0)


@lru_cache(1)
def encoder_of(model: str, end: int) -> Encoder:
    """One encoder per worker process, so that its tasks share the words learned."""
    return Encoder(model, end)


def write_tokens(
    df: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Writes the ids of every text plus ``end`` to a new file set at ``path``, in ascending order of keys.

    ``tokenizer`` is the JSON file of a fast tokenizer, which is sent to the executors. A null text
    has only the end id; null keys come first, rows with equal keys stand in any order.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        from pyspark import TaskContext

        encoder, part, block, before = encoder_of(model.value, end), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            i = 0
            while i < len(texts):
                done = sizes[i - 1] if i else 0
                j = max(i + 1, int(np.searchsorted(sizes, done + TEXTS_AT_ONCE, "right")))
                ids, counts = encoder(texts.slice(i, j - i))
                columns = [[part], [block], [before], [encoder.bits], [batch.column(0).slice(i, j - i).to_pylist()], [counts], [pack(ids, encoder.bits)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                i, block, before = j, block + 1, before + len(ids)

    longs = pa.list_(pa.int64())
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), longs, longs, pa.binary()]
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first())
    ordered.mapInArrow(encode, SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    offsets = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                starts = np.cumsum(counts) - counts
                ids = unpack(row["ids"], row["bits"], 0, int(counts.sum())).astype("<u4")
                sums = [zlib.crc32(ids[s : s + c]) for s, c in zip(starts, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(row["offset"] + row["before"] + starts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.join(offsets, "part").mapInArrow(decode, "key long, start long, n_tokens long, ids_crc32 long")


def token_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Tokenizes all ``documents`` into packed files and tells what a reader finds in them."""
    path = scratch_path(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end)
    return read_documents(spark, path).withColumnRenamed("key", "doc_id")
