"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder of token files holds, per shard:

* ``kind=ids``   - the ids of all its documents, one unsigned little-endian
  integer of 2 or 4 bytes each, nothing between them.  Every document ends with id 0.
* ``kind=index`` - one record of 16 bytes per document: its id and the place of
  its end in the ids file, both 64 bits wide.

Documents stand in ascending order of their ids, within a shard and from shard
to shard.  Where a shard begins in the whole corpus is not stored: the sizes of
the files before it add up to it.

Both files come from Spark's text writer, so a lost task is simply run again and
any store that Spark reaches can hold them.  What the writer puts after each row
is part of the format: zero bytes that are a document's end id, and the upper
bytes of the place of its end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.sources.workspace import new_folder

#: Index records; the id -2^63 stands for a document without one.
RECORD = np.dtype([("doc_id", "<i8"), ("end", "<u8")])
NO_ID = -(1 << 63)
#: Ids are encoded and read back in portions of about this many bytes.
PORTION_BYTES = 4 << 20
#: Words remembered at most before the memory starts anew.
KNOWN_WORDS = 1_000_000

_WORD_START = re.compile(r" (?=\S)")
#: How byte-level tokenizers cut a text into pieces that are encoded one by one.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters whose classes are the same in all versions of Unicode; other words go through the whole tokenizer.
_SETTLED = re.compile(r"[\n -~¡-ɏ‐-‧‰-⁞€]*")


def byte_alphabet() -> dict[int, int]:
    """The character that byte-level tokenizers write for each byte: itself if it is printable, else the next free one from 256 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class _Memory(dict):
    """Answers of ``make``, each computed once."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class ByteLevelEncoder:
    """Encodes whole texts with a byte-level tokenizer, and each word only once.

    Such a tokenizer starts a new piece at every space that a word follows, so the
    ids of a text are those of its words, each with the space before it.
    ``plain_specials`` makes the names of control tokens ordinary text.
    """

    def __init__(self, model: str, plain_specials: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = plain_specials
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) if names and not plain_specials else r"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.bytes_of[i] = len(token)  # byte-level tokens have one character per byte
        self.alphabet = byte_alphabet()
        self.pieces = _Memory(self._piece)
        self.words = _Memory(self._word)
        self.written = [i.to_bytes(self.width, "little") for i in range(len(self.bytes_of))]
        self.tokenize = self.tokenizer.model.tokenize

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.alphabet)
        return b"".join([self.written[token.id] for token in self.tokenize(letters)])

    def _word(self, word: str) -> bytes:
        """The ids of a word and the space before it."""
        if word.isascii():  # most words are one piece, or two with the mark after them
            if word.isalpha():
                return self.pieces[" " + word]
            if word[:-1].isalpha() and word[-1] in ",.;:!?":
                return self.pieces[" " + word[:-1]] + self.pieces[word[-1]]
        return self.ids(" " + word)

    def ids(self, text: str) -> bytes:
        """The ids of a short text, each ``width`` bytes wide."""
        if _SETTLED.fullmatch(text) and not self.special.search(text):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=f"<u{self.width}").tobytes()

    def forget(self, limit: int = KNOWN_WORDS) -> None:
        """Start the memory anew when it holds more than ``limit`` words."""
        if len(self.words) + len(self.pieces) > limit:
            self.words.clear()
            self.pieces.clear()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *words = _WORD_START.split(text)
        return self.ids(first) + b"".join(map(self.words.__getitem__, words))


def portions(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Whole texts in lists of about ``PORTION_BYTES``, with the row of the first; null texts are empty."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > PORTION_BYTES:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def write_token_files(docs: DataFrame, path: str, model: str) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file content ``model`` into token files under ``path``.

    Null and empty texts have only the end id.  Documents without an id come
    first; rows that repeat an id are documents of their own, in an order that
    depends on their texts alone.  An empty table gives an empty folder.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("tie", F.xxhash64("text"))
    # One shuffle of the texts; Spark sizes the shards by the session's settings for shuffles.
    ordered = docs.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")

    def encode(batches):
        encoder, end, index = ByteLevelEncoder(model), 0, []
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, texts in portions(batch.column(1)):
                encoder.forget()
                data = list(map(encoder.encode, texts))
                records = np.empty(len(data), RECORD)
                records["doc_id"] = ids[first : first + len(data)]
                records["end"] = end + np.cumsum([len(d) // encoder.width + 1 for d in data])
                end = int(records["end"][-1])
                index.append(records)
                yield _rows("ids", data)
        size = RECORD.itemsize
        for records in index:
            raw = records.tobytes()
            yield _rows("index", [raw[at : at + size - encoder.width] for at in range(0, len(raw), size)])

    def _rows(kind: str, values: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(values)), pa.array(values, pa.binary())], names=["kind", "value"])

    width = ByteLevelEncoder(model).width
    rows = ordered.select("doc_id", "text").mapInArrow(encode, "kind string, value binary")
    rows = rows.select("kind", F.spark_partition_id().alias("shard"), F.col("value").cast("string"))
    place = F.monotonically_increasing_id()
    rows = rows.withColumn("place", place).sortWithinPartitions("shard", "kind", "place").drop("place")
    rows.write.partitionBy("shard", "kind").option("lineSep", "\0" * width).text(path)


def token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards under ``path``: shard, ids and index (locations), and base, the ids of all shards before it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    files = files.select("path", "length", F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"))
    shards = files.groupBy("shard").agg(
        *(F.max(F.when(F.contains("path", F.lit(f"kind={kind}/")), F.struct("path", "length"))).alias(kind) for kind in ("ids", "index"))
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file, not per document
    base = F.coalesce(F.sum("ids.length").over(before), F.lit(0))
    return shards.select("shard", F.col("ids.path").alias("ids"), F.col("index.path").alias("index"), base.alias("base_bytes"))


def _mapped(location: str) -> pa.NativeFile:
    """A file of a mounted folder mapped into memory; files in other stores are read piece by piece."""
    store, name = fs.FileSystem.from_uri(location)
    if isinstance(store, fs.LocalFileSystem):
        store = fs.LocalFileSystem(use_mmap=True)
    return store.open_input_file(name)


def read_token_files(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds the document's ids as unsigned little-endian integers of 32
    bits, its end id included.  ``width`` is the number of bytes per id in the files.
    """

    def scan(batches):
        for batch in batches:
            for ids, index, base in zip(*(c.to_pylist() for c in batch.columns)):
                yield from documents(ids, index, base // width)

    def documents(ids: str, index: str, base: int) -> Iterator[pa.RecordBatch]:
        with _mapped(ids) as tokens, _mapped(index) as records:
            start = 0
            while block := records.read_buffer(10_000 * RECORD.itemsize):
                block = np.frombuffer(block, RECORD)
                ends = block["end"].astype(np.int64)
                starts = np.concatenate(([start], ends[:-1]))
                start = int(ends[-1])
                first = 0
                while first < len(block):  # as many documents as fit into a portion, one at least
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + PORTION_BYTES // 4, side="right")))
                    part = slice(first, last)
                    data = np.frombuffer(tokens.read_buffer(int(ends[last - 1] - starts[first]) * width), f"<u{width}")
                    offsets = np.concatenate((starts[part], ends[last - 1 : last])) - starts[first]
                    values = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), last - first, [None, pa.py_buffer(offsets * 4), pa.py_buffer(data.astype("<u4"))]
                    )
                    doc_ids = pa.array(block["doc_id"][part].copy(), mask=block["doc_id"][part] == NO_ID)
                    columns = [doc_ids, pa.array(base + starts[part]), pa.array(ends[part] - starts[part]), values.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
                    first = last

    shards = token_shards(spark, path).select("ids", "index", "base_bytes").repartition(F.col("ids"))
    return shards.mapInArrow(scan, "doc_id long, start long, n_tokens long, ids binary")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Location of a public tokenizer's vocabulary, by default under the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and describe every document."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    path = new_folder(spark)
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, model)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
