"""Token-id files in patched frame-of-reference blocks.

The ids of all documents, in ascending order of doc_id, are cut into blocks. A block stores its minimum, then each
id's difference from it in as many bits as most of them need; the few larger ones are listed beside the
block with their places. A segment holds the blocks of some whole documents with the byte at which each block
starts, so that a reader can go straight to one. Segments are the rows of a Parquet table, which gives
every file system, partial reads and retried tasks for free.

Defined results: texts are read whole, however long; a null or empty text has only its end id; a null doc_id comes first; repeated rows are written
each; extra columns are ignored; an empty table gives an empty file.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import table
from quayside.workspace import new_lake

BLOCK_IDS = 4_096
SEGMENT_IDS = 1 << 18   # ids after which a segment ends with its document
PACKED_SHARE = 0.95     # share of a block's ids that its bit width must hold
REMEMBERED = 1_000_000  # words whose ids a task keeps at hand
UNSURE = re.compile(r"(?:^|\s) ")  # a space that no such character precedes
HEAD = np.dtype([("least", "<u4"), ("count", "<u2"), ("outliers", "<u2"), ("bits", "u1")])
SEGMENTS = ("part int, first long, n_ids long, doc_ids array<long>, lengths array<int>, block_starts array<int>, blocks binary")


def pack_block(ids: np.ndarray) -> bytes:
    least = ids.min()
    rest = (ids - least).astype(np.uint32)
    needed = np.sort(np.frexp(rest.astype(np.float64))[1])
    bits = int(needed[int(np.ceil(PACKED_SHARE * len(ids))) - 1])
    out = np.flatnonzero(rest >> np.uint64(bits)) if bits < 32 else np.zeros(0, int)
    packed = np.packbits(np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - bits:])
    head = np.array([(least, len(ids), len(out), bits)], HEAD)
    return head.tobytes() + packed.tobytes() + out.astype("<u2").tobytes() + rest[out].astype("<u4").tobytes()


def unpack_block(data: bytes, at: int) -> np.ndarray:
    head = np.frombuffer(data, HEAD, 1, at)[0]
    count, bits, outliers = int(head["count"]), int(head["bits"]), int(head["outliers"])
    at += HEAD.itemsize
    size = (count * bits + 7) // 8
    flags = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * bits).reshape(count, bits)
    rest = flags @ (np.uint64(1) << np.arange(bits, dtype=np.uint64)[::-1])
    places = np.frombuffer(data, "<u2", outliers, at + size)
    rest[places] = np.frombuffer(data, "<u4", outliers, at + size + 2 * outliers)
    return (rest + np.uint64(head["least"])).astype("<u4")


def pack_blocks(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Blocks of a segment and the byte at which each starts."""
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return [0, *np.cumsum([len(b) for b in blocks])[:-1].tolist()], b"".join(blocks)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: its own Latin-1 character where that
    is visible, and for the others the characters from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class WordIds(dict):
    """Ids, as bytes, of words that follow a space or that don't; each word is encoded when first met."""

    def __init__(self, tokenizer, after_space: bool):
        super().__init__()
        self.tokenize, self.split, self.space = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str, " " * after_space
        self.marks = {mark: self._ids([mark]) for mark in ",.;:!?"}

    def _ids(self, pieces: list[str]) -> bytes:
        return array("I", [t.id for piece in pieces for t in self.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isascii() and word.isalpha():  # letters, with the space before them, are one pre-token
            ids = self._ids([BYTE_LETTERS[32] + word if self.space else word])
        elif word.isalpha():
            ids = self._ids([(self.space + word).encode().decode("latin-1").translate(BYTE_LETTERS)])
        elif word[-1:] in self.marks and word[:-1].isalpha():  # and end before a mark
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self._ids([piece for piece, _ in self.split(self.space + word)])
        self[word] = ids
        return ids


class FragmentTokenizer:
    """Encodes a text word by word, each distinct word once.

    A pre-token that holds a character other than white space ends before the next white space, so
    between such a character and a space the text can be cut without changing any id. In most
    texts every space is such a place; others are encoded whole."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.first, self.later = WordIds(self.tokenizer, False), WordIds(self.tokenizer, True)

    def ids(self, text: str) -> np.ndarray:
        if UNSURE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        first, *words = text.split(" ")
        return np.frombuffer(self.first[first] + b"".join(map(self.later.__getitem__, words)), np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> FragmentTokenizer:
    return FragmentTokenizer(definition)


def _segments(definition, end_id: int):
    def segments(batches):
        tokenizer = _tokenizer(definition.value)
        part, first, held, size = TaskContext.get().partitionId(), 0, [], 0

        def segment() -> pd.DataFrame:
            starts, blocks = pack_blocks(np.concatenate([ids for _, ids in held]))
            return pd.DataFrame({"part": [part], "first": [first], "n_ids": [size], "doc_ids": [[d for d, _ in held]],
                                 "lengths": [[len(ids) for _, ids in held]], "block_starts": [starts], "blocks": [blocks]})

        for batch in batches:
            doc_ids = [None if d is None else int(d) for d in batch["doc_id"]]
            for doc_id, text in zip(doc_ids, batch["text"]):
                held.append((doc_id, np.append(tokenizer.ids(text or ""), np.uint32(end_id))))
                size += len(held[-1][1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    first, held, size = first + size, [], 0
        if held:
            yield segment()

    return segments


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, to the new folder ``path``.
    Texts are put in order before they are encoded, so that each is encoded once."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Ids come as text: beside a null, pandas would turn them into floating-point numbers.
    ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(_segments(definition, end_id), SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``ids``): each document's ids, little-endian unsigned 32-bit, and the number of ids
    before it."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("total")).toPandas().sort_values("part")  # a row per written partition
    offsets = dict(zip(totals["part"].tolist(), (totals["total"].cumsum() - totals["total"]).tolist()))

    def documents(batches):
        for batch in batches:
            for s in batch.itertuples():
                ids = np.concatenate([unpack_block(s.blocks, at) for at in s.block_starts])
                ends = np.cumsum(s.lengths, dtype=np.int64)
                starts = ends - s.lengths
                yield pd.DataFrame({"doc_id": s.doc_ids, "start": offsets[s.part] + s.first + starts,
                                    "ids": [ids[i:j].tobytes() for i, j in zip(starts, ends)]})

    rows = segments.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    return (rows.mapInPandas(documents, "doc_id string, start long, ids binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, from files written and read back."""
    path = new_lake(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
