"""Token counts of documents that are kept up to date through edits.

A text is cut at single spaces between other characters, where no token of the tokenizer can
span. Runs of such parts are the leaves of a tree that sums characters and tokens. An edit
re-encodes only the leaves it touches, and a neighbour where the cut between them is no
longer a safe one, then updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512

_CUT = re.compile(r"(?<=\S) (?=\S)")


class PartCounts(dict):
    """Token counts of text parts, remembered for short ones."""

    def __init__(self, ranks: bytes, limit: int = 500_000):
        import tiktoken

        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("parts", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.limit = limit

    def __missing__(self, part: str) -> int:
        count = len(self.encoding.encode_ordinary(part))
        if len(part) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[part] = count
        return count

    def of(self, text: str) -> int:
        """Tokens of a text, as the sum over its parts."""
        if not text:
            return 0
        first, *others = _CUT.split(text)
        return self[first] + sum([self[" " + x] for x in others])


def leaves_of(text: str) -> list[str]:
    """``text`` in pieces of at least LEAF_CHARS characters that end where a cut is safe."""
    leaves, start = [], 0
    while cut := _CUT.search(text, start + LEAF_CHARS):
        leaves.append(text[start : cut.start()])
        start = cut.start()
    return [*leaves, text[start:]]


class CountTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, text: str, counts: PartCounts):
        self.counts, self.leaves, self.encoded = counts, leaves_of(text), len(text)
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(self.leaves, self.size):
            self.chars[i], self.tokens[i] = len(leaf), counts.of(leaf)
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character at ``at`` (or the last one), and its place in it."""
        i = 1
        while i < self.size:
            i *= 2
            if at >= self.chars[i] and self.chars[i + 1]:
                at -= self.chars[i]
                i += 1
        return i - self.size, at

    def _put(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        i = leaf + self.size
        self.chars[i], self.tokens[i] = len(text), self.counts.of(text)
        self.encoded += len(text)
        while i := i // 2:
            self._add_up(i)

    def _neighbour(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.leaves):
            if self.leaves[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; what lies beyond the end is ignored."""
        at = max(0, min(at, self.chars[1]))
        end = min(at + max(0, removed), self.chars[1])
        first, start = self._leaf_at(at)
        last, stop = self._leaf_at(end)
        text = self.leaves[first][:start] + inserted + self.leaves[last][stop:]
        gone = [i for i in range(first + 1, last + 1) if self.leaves[i]]
        while (left := self._neighbour(first, -1)) is not None and not (text and _CUT.match(self.leaves[left][-1] + text[:2], 1)):
            gone.append(first)
            first, text = left, self.leaves[left] + text
        while (right := self._neighbour(last, 1)) is not None and not (text and _CUT.match(text[-1] + self.leaves[right][:2], 1)):
            gone.append(right)
            last, text = right, text + self.leaves[right]
        for leaf in gone:
            self._put(leaf, "")
        self._put(first, text)

    @property
    def text(self) -> str:
        return "".join(self.leaves)


def count_tokens_through_edits(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of each row's text before and after its edits.

    ``docs`` has doc_id, text and edits, an array of ``at, removed, inserted`` in characters,
    applied in order, each to the text that the ones before left. Returns doc_id, n_tokens,
    edited_tokens, edited_text and encoded_chars, the characters that the edits made it
    encode again. A NULL text counts as empty, NULL edits and NULL fields as no change; every
    row gives one. Other columns are ignored.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = PartCounts(ranks.value)
        for batch in batches:
            rows = []
            for text, edits in zip(batch["text"], batch["edits"]):
                tree = CountTree(text or "", counts)
                before, read = tree.tokens[1], tree.encoded
                for edit in edits if edits is not None else ():
                    if edit is not None and edit["at"] is not None:
                        tree.edit(int(edit["at"]), int(edit["removed"] or 0), edit["inserted"] or "")
                rows.append((before, tree.tokens[1], tree.text, tree.encoded - read))
            done = pd.DataFrame(rows, columns=["n_tokens", "edited_tokens", "edited_text", "encoded_chars"])
            done.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield done

    edits = F.col("edits").cast("array<struct<at:long,removed:long,inserted:string>>")
    return docs.select(F.col("doc_id"), "text", edits.alias("edits")).mapInPandas(counted, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, edited_tokens long, edited_text string, encoded_chars long")
