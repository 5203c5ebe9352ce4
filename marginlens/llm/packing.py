"""Pack tokenised documents into fixed-length training sequences with the sum-of-squares rule.

Each partition of the input is packed in one pass while it is tokenised, so
nothing is shuffled.  A document's full windows become sequences at once; the
rest is an item for an open window.  The rule looks at how many open windows
stand at each fill level and places the item where the sum of the squared
counts grows least, which keeps all levels in stock and lets later items fit.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Split pattern of byte-level BPE vocabularies; possessive where nothing can be given back.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# Too long for the split pattern before a word, which looks for the place to stop by going back.
LONG_SPACE = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{10000,}+(?=\P{White_Space})")

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_bpe(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the byte-level BPE vocabulary of a tokenizer file (the text of its JSON).

    A special token's string in a text is that token's single id.
    """
    # the file writes each byte as a printable character: itself, or the next one from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text.

    Of a run of white space before a word, all but the last character is one part of
    the text to the encoder.  Very long runs are cut there beforehand, with equal ids.
    """
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > 10_000 else ():
        parts += [encoder.encode_to_numpy(text[at : run.start()], allowed_special="all"), encoder.encode_ordinary(run[0][:-1])]
        at = run.end() - 1
    parts.append(encoder.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4")


class SumOfSquares:
    """Open windows by fill level.  ``add`` and ``close`` return windows that are complete.

    An item is (document, start, ids, document's length); a window is the list
    of its items.  At most ``most_open`` windows stay open: beyond that, and at
    the end, their items are laid end to end and cut at window borders, so only
    the last sequence needs padding.
    """

    def __init__(self, size: int, most_open: int = 4096) -> None:
        self.size, self.most_open, self.n_open = size, most_open, 0
        self.level = np.zeros(size + 1, dtype=np.int64)  # open windows at each fill level
        self.windows: dict[int, list[list[tuple]]] = defaultdict(list)

    def choose(self, length: int) -> int:
        """The fill level (0: a new window) where the item adds least to the sum of squared counts."""
        size, level = self.size, self.level
        best, growth = 0, 2 * int(level[length]) + 1
        there = level[1 : size - length + 1]
        if len(there):
            # moving a window from level h to h + length; a full one leaves the count
            added = np.where(there > 0, 2 * (level[length + 1 :] - there) + 2, np.iinfo(np.int64).max)
            if there[-1] > 0:
                added[-1] -= 1
            at = len(added) - 1 - int(np.argmin(added[::-1]))  # of equals, the fullest window
            if added[at] <= growth:
                best = at + 1
        return best

    def add(self, item: tuple) -> list[list[tuple]]:
        length = len(item[2])
        if length == self.size:
            return [[item]]
        at = self.choose(length)
        if at:
            window = self.windows[at].pop()
            self.level[at] -= 1
        else:
            window = []
            self.n_open += 1
        window.append(item)
        if at + length == self.size:
            self.n_open -= 1
            return [window]
        self.windows[at + length].append(window)
        self.level[at + length] += 1
        return self.close(False) if self.n_open > self.most_open else []

    def close(self, last: bool = True) -> list[list[tuple]]:
        items = [item for at in sorted(self.windows, reverse=True) for window in self.windows[at] for item in window]
        self.windows.clear()
        self.level[:] = 0
        self.n_open = 0
        done: list[list[tuple]] = []
        window: list[tuple] = []
        room = self.size
        for doc, start, ids, total in items:
            while len(ids):
                piece, ids = ids[:room], ids[room:]
                window.append((doc, start, piece, total))
                start += len(piece)
                room -= len(piece)
                if not room:
                    done.append(window)
                    window, room = [], self.size
        if window and last:
            done.append(window)
        elif window:  # keeps the unfilled rest open
            self.windows[self.size - room].append(window)
            self.level[self.size - room] += 1
            self.n_open = 1
        return done


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, laid into sequences of at most ``size`` ids.

    Reads ``doc_id`` and ``text`` (null: empty).  Every document ends with
    ``end_id``, so an empty one is a piece of that id alone; repeated rows are
    packed each.  Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  A sequence's pieces follow
    each other from offset 0.  One sequence per partition may end early.  An
    empty table gives no rows.
    """
    context = documents.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:  # a setting of the job, some MB at most
        vocabulary = context.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_bpe(vocabulary.value)
        state = SumOfSquares(size)
        sequence = TaskContext.get().partitionId() << 36
        end = np.array([end_id], dtype="<u4")

        def rows(windows: list[list[tuple]]) -> list[tuple]:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for doc, start, ids, total in window:
                    out.append((doc, start, ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            return out

        def frame(out: list[tuple]) -> pd.DataFrame:
            table = pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            return table.astype({"doc_id": "Int64"})

        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = np.concatenate([encode(encoder, text or ""), end])
                for start in range(0, len(ids), size):  # copies, as a view in an open window would hold all ids
                    out += rows(state.add((doc, start, ids[start : start + size].copy(), len(ids))))
                if len(out) >= 4096:
                    yield frame(out)
                    out = []
            if out:
                yield frame(out)
        if out := rows(state.close()):
            yield frame(out)

    return documents.select("doc_id", "text").mapInPandas(run, PIECES)
