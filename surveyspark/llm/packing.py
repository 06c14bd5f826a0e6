"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.shared import kept_by_worker, row_key
from surveyspark.sources.tables import read_table

# Ids of one group of documents kept in a task until they are packed (16 MB).
GROUP_TOKENS = 1 << 22
# Words whose ids a worker remembers between tasks (about 175 MB at most).
KNOWN_WORDS = 700_000
_PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


# Characters that byte-level vocabularies write for bytes without a printable one.
_BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer:
    """Ids of a tokenizer file that lower-cases, drops white space and reads runs of
    letters by themselves (byte-level BPE).

    A word is encoded once and then looked up.  Plain words go straight to the
    model, others and texts that may hold a special token through the whole
    tokenizer.  Ids come as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.known = _Known(self)
        self.parts: dict[bytes, bytes] = {b"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: bytes) -> bytes | None:
        """Ids of a word of Latin letters; None if it has anything else."""
        text = word.decode()
        if not text.isalpha() or (len(text) != len(word) and (max(text) > "\u024f" or "\u0130" in text)):
            return None
        raw = text.lower().encode().decode("latin-1").translate(_BYTE_NAMES)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(raw)])

    def word(self, word: bytes) -> bytes:
        """Ids of one word, from those of its letters and of the signs behind them."""
        stem = word.rstrip(_SIGNS)
        found = self.parts.get(stem)
        if found is None:
            found = self._letters(stem)
            if found is None:  # its end may belong to the signs behind it
                return self._whole(word.decode())
            self.parts[stem] = found
        if len(stem) == len(word):
            return found
        signs = word[len(stem) :]
        if signs not in self.parts:
            self.parts[signs] = self._whole(signs.decode())
        return found + self.parts[signs]

    def encode(self, text: str) -> bytes:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        if "<|" in text:
            return self._whole(text)
        # A-Z are lower-cased by the tokenizer too; here it makes words meet sooner
        words = text.encode().lower().replace(b"\n", b" ").split(b" ")
        return b"".join(map(self.known.__getitem__, words))


class _Known(dict):
    """Words with their ids; a new word is encoded when it is first asked for."""

    def __init__(self, tokenizer: WordTokenizer):
        super().__init__({b"": b""})
        self.tokenizer = tokenizer

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = self.tokenizer.word(word)
        return found


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin and an offset there for each size.

    The longest piece goes first, each into the first bin with room.  A
    tournament tree over the bins keeps at every node the most room below it,
    so the bin is found in as many steps as the tree is high.
    """
    count = len(sizes)
    leaves = 1 << max(0, count - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        need, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            node += room[node] < need
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _packer(tokenizer_path: str, end_id: int, length: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept_by_worker(f"words of {tokenizer_path}", lambda: WordTokenizer(tokenizer_path))
        first = TaskContext.get().partitionId() << 40  # sequences of this task
        docs: list[pa.Array] = []
        rows: list[tuple] = []  # document in the group, start, ids, ids of its document
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal docs, rows, held, first
            if rows:
                bins, offsets = first_fit_decreasing(np.array([len(r[2]) // 4 for r in rows]), length)
                all_docs = pa.concat_arrays(docs)
                for at in range(0, len(rows), 2000):
                    some = rows[at : at + 2000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            all_docs.take(pa.array([r[0] for r in some], pa.int64())),
                            pa.array([r[1] for r in some], pa.int64()),
                            pa.array([len(r[2]) // 4 for r in some], pa.int64()),
                            pa.array([r[2] for r in some], pa.binary()),
                            pa.array([r[3] for r in some], pa.int64()),
                            pa.array(first + bins[at : at + 2000]),
                            pa.array(offsets[at : at + 2000]),
                        ],
                        ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                    )
                first += int(bins.max()) + 1
            docs, rows, held = [], [], 0

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                base = sum(map(len, docs))
                docs.append(some.column("doc"))
                for row, text in enumerate(some.column("text").to_pylist()):
                    ids = tokenizer.encode(text or "") + end
                    rows += [(base + row, s // 4, ids[s : s + 4 * length], len(ids) // 4) for s in range(0, len(ids), 4 * length)]
                    held += len(ids) // 4
                if held >= GROUP_TOKENS:
                    yield from packed()
        yield from packed()

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of ``length`` ids.

    Documents are dealt at random into groups of about ``GROUP_TOKENS`` ids.
    Each group is packed by itself: documents are cut every ``length`` ids and
    the pieces placed first-fit decreasing, so groups need no coordination and
    padding stays small.  The dealing follows a hash of the row, so a task that
    runs again builds the same sequences.

    One row a piece: the id column, ``start`` (the document's ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (ids of the document with the closing ``end_id``), ``sequence_id`` and
    ``offset`` there.  A null or empty text is the closing id alone.  Rows that
    repeat an id are packed as documents of their own.  An empty table gives no
    pieces.  Executors must find ``tokenizer_path`` on their own disks.
    """
    doc_type = docs.schema[id_col].dataType.simpleString()
    dealt = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("deal"))
    return (
        dealt.repartition("deal").sortWithinPartitions("deal").select("doc", "text")
        .mapInArrow(_packer(tokenizer_path, end_id, length), f"doc {doc_type}, {_PIECES}")
        .withColumnRenamed("doc", id_col)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
