"""Packing tokenized documents into training sequences of a fixed length.

Every document is encoded and closed with an end id. Documents longer than a sequence are
cut; all pieces are then packed by best fit into a bounded number of open sequences. The
open sequences are kept in a bit set by free space, so the best fit is one bit search, and
when too many are open, the fullest is closed. Each task places its longest pieces first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.tables import read_table, written

LENGTH = 2048
END_ID = 0
OPEN_SEQUENCES = 8192
#: Sequences that one task fills, so that the few it leaves part empty don't count.
SEQUENCES_PER_TASK = 8192
TOKENIZER = "word_bpe_49k.json"


class WordEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit values.

    Serves tokenizers that drop white space and never join across it: the text is cut at
    spaces and the ids of short parts are remembered, which gives the ids of the whole text.
    It must also read capitals as small letters and part letters from punctuation, so that
    ``Word,`` and ``word`` share an entry.
    """

    def __init__(self, tokenizer_json: str, limit: int = 800_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), limit
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def learn(self, parts: set[str]) -> None:
        """Encode the new plain words among ``parts`` together, which is much faster than one by one.

        A plain word's last token, and no other, carries the end-of-word mark.
        """
        words = {part.rstrip(".,;:!?").lower() for part in parts if part not in self}
        words = [x for x in words if x not in self and len(x) <= 64 and x.isalpha() and "\u03c2" not in x]
        if len(self) + len(words) > self.limit:
            self.clear()
        for start in range(0, len(words), 2000):
            some = words[start : start + 2000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                raw, at = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.update(zip(some, (raw[a:b] for a, b in zip(at, at[1:]))))

    def __missing__(self, part: str) -> bytes:
        word = part.rstrip(".,;:!?")
        # a capital sigma has two small forms, so it is left to the tokenizer
        if word.isalpha() and "\u03a3" not in word and (plain := word.lower()) != part and plain.isalpha():
            return self[plain] + (self[part[len(word) :]] if len(word) < len(part) else b"")
        ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        if len(part) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[part] = ids
        return ids

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; NULL and empty ones have none."""
        for some in batched(texts, 256):
            parts = [text.replace("\n", " ").split(" ") if text else [] for text in some]
            self.learn(set().union(*parts))
            yield from (b"".join(map(self.__getitem__, x)) for x in parts)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    return WordEncoder(tokenizer_json)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition from ``folder``, or from the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of the pieces of each row's tokens and end id."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary, a few MB
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            rows, columns = [], ([], [], [], [])
            for row, ids in enumerate(encoder.ids(text.as_py() for text in batch.column("text"))):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, LENGTH)):
                    own = ids[4 * start : 4 * (start + LENGTH)]
                    rows.append(row)
                    for column, value in zip(columns, (piece, start, len(own) // 4, zlib.crc32(own))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()), *(pa.array(x, pa.int64()) for x in columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, first_id: int, most: int = OPEN_SEQUENCES):
        self.next_id, self.most, self.count = first_id, most, 0
        self.free = 0  # bit i is set while a sequence with i free places is open
        self.at: list[list[int]] = [[] for _ in range(LENGTH + 1)]

    def _take(self, free: int) -> int:
        sequence = self.at[free].pop()
        if not self.at[free]:
            self.free ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece."""
        if fitting := self.free >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = LENGTH, self.next_id
            self.next_id += 1
        if left := free - length:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.at[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, LENGTH - free


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bins = OpenSequences(TaskContext.get().partitionId() << 40)
    for batch in batches:
        placed = np.array([bins.place(x) for x in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. NULL and empty
    texts give their end id alone. Each row is packed, repeated ones each time; other columns
    are ignored. Sequences are full but for the few that a task leaves open.
    """
    pieces = written(token_pieces(docs, read_tokenizer(tokenizer_folder)), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = int(tokens // (LENGTH * SEQUENCES_PER_TASK)) + 1
    return pieces.repartition(tasks).sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(_placed, f"{', '.join(f'{x} {y}' for x, y in pieces.dtypes)}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
