"""Pack tokenized documents into training sequences, as few as possible.

Documents are tokenized where they lie; only lengths move after that.  Pieces are packed in groups of bounded
size: best fit first, then a local search that exchanges pieces between sequences that are not full.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.words import portions, text_buffer, word_bounds, word_hashes
from tidemart.session import shared_dir

LIMIT = 2048
GROUP = 2_500  # pieces packed together; a group wastes less than one sequence
WORDS_KEPT = 8_000_000  # words whose ids a Python worker remembers, about 60 bytes each
MARK, LETTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
MARK[[44, 46]] = LETTER[65:91] = LETTER[97:123] = True
END = np.array([0], dtype="<u4").tobytes()
PATIENCE = 20  # sequences that the local search tries in vain to empty before it ends
PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of whole texts, with each distinct word tokenized once and remembered by its 64-bit hash.

    For tokenizers that lower-case, drop white space and never join across it or across the edge of a run of
    letters.  Plain words go straight to the tokenizer's merge model; all others go through the whole tokenizer.
    """

    _made: dict[str, WordIds] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Byte-level models write each byte as a visible character: itself, or one from 256 up.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = dict(zip((b for b in range(256) if b not in visible), range(256, 512), strict=False))
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted
        self.at, self.count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    @classmethod
    def of(cls, definition: str) -> WordIds:
        """One per Python worker, so that what it remembers serves all its tasks."""
        if definition not in cls._made:
            cls._made[definition] = cls(definition)
        return cls._made[definition]

    def _tokenize(self, words: list[str]) -> list[list[int]]:
        merge, found, odd = self.tokenizer.model.tokenize, [], []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha():
                found.append([t.id for t in merge(word.lower())])
            elif word.isalpha() and "\u03a3" not in word and is_normalized("NFC", word) and (w := word.lower()).isalpha():
                found.append([t.id for t in merge(w.encode().decode("latin-1").translate(self.letters))])
            else:
                found.append([])
                odd.append(i)
        for i, e in zip(odd, self.tokenizer.encode_batch_fast([words[i] for i in odd], add_special_tokens=False),
                        strict=True):
            found[i] = e.ids
        return found

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self._tokenize(words)
        count = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4", int(count.sum()))])
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.at, self.count = np.concatenate([self.at, at])[order], np.concatenate([self.count, count])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and, for each text (plus one), the index of its first id."""
        data, offsets = text_buffer(texts)
        starts, stops, first = word_bounds(data, offsets)
        tail = np.flatnonzero(MARK[data[stops - 1]] & LETTER[data[np.maximum(stops - 2, 0)]] & (stops - starts > 1))
        if len(tail):  # a full stop or comma after a letter is a word of its own, which leaves fewer distinct words
            first = first + np.searchsorted(tail, first)
            marks = stops[tail] - 1
            stops[tail] -= 1
            starts, stops = np.insert(starts, tail + 1, marks), np.insert(stops, tail + 1, marks + 1)
        # Marks such as <|name|> can be special tokens, whose case counts.
        cased = ((data[:-1] == 60) & (data[1:] == 124)).any()
        hashes = word_hashes(data, starts, stops, *[np.arange(256, dtype=np.uint8)] * bool(cased))
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > WORDS_KEPT:
            self._forget()
        new = np.ones(len(distinct), dtype=bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)] != distinct
        if new.any():
            at = example[new]
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), stops[at].tolist(),
                                                                          strict=True)])
        slot = np.searchsorted(self.hashes, distinct)[which]
        count = self.count[slot]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.at[slot] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[first]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and a closing id 0, cut after ``limit`` ids.

    Only longer documents are cut.  Null texts count as empty and are one id long.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(definition.value)
        for whole in batches:
            for batch in portions(whole, size=16 << 20):
                ids, first = words.encode(batch["text"])
                rows = []
                for key, a, b in zip(batch["doc_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    own = ids[a:b].tobytes() + END
                    rows += [(key, i // limit, i, min(limit, b - a + 1 - i), zlib.crc32(own[4 * i:4 * (i + limit)]))
                             for i in range(0, b - a + 1, limit)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(cut, PIECES)


class Bins:
    """Pieces in sequences of at most ``limit`` ids."""

    def __init__(self, lengths: np.ndarray, limit: int):
        self.size, self.limit = lengths, limit
        self.bin = np.full(len(lengths), -1)
        self.free: np.ndarray = np.zeros(0, dtype=np.int64)

    def best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that has room."""
        free, spaces, some = [], [[] for _ in range(self.limit + 1)], 0  # some: bit r is set if spaces[r] isn't empty
        for i in np.argsort(-self.size, kind="stable").tolist():
            n = int(self.size[i])
            if fitting := some >> n:
                room = n + (fitting & -fitting).bit_length() - 1
                to = spaces[room].pop()
                if not spaces[room]:
                    some ^= 1 << room
            else:
                room, to = self.limit, len(free)
                free.append(room)
            self.bin[i], free[to] = to, room - n
            if room > n:
                spaces[room - n].append(to)
                some |= 1 << (room - n)
        self.free = np.array(free, dtype=np.int64)

    def _put(self, i: int, to: int) -> None:
        self.free[self.bin[i]] += self.size[i]
        self.free[to] -= self.size[i]
        self.bin[i] = to

    def _improve(self, source: int) -> bool:
        """One step that makes ``source`` emptier and a fuller sequence fuller, so that squared fill grows."""
        own = np.flatnonzero(self.bin == source)
        own = own[np.argsort(-self.size[own])]
        ok = (self.free > 0) & (self.free <= self.free[source])
        ok[source] = False
        for i in own:  # move a piece
            room = np.where(ok & (self.free >= self.size[i]), self.free, self.limit + 1)
            if len(room) and room.min() <= self.limit:
                self._put(i, int(room.argmin()))
                return True
        others = np.flatnonzero(ok[self.bin])
        reach = self.free[self.bin[others]] + self.size[others]  # what could stand in the other piece's place
        groups = [(i,) for i in own] + [(i, j) for a, i in enumerate(own[:8]) for j in own[a + 1:8]]
        best = (0, None, None)
        for group in groups:  # one or two pieces for a shorter one
            n = sum(self.size[i] for i in group)
            gain = np.where(reach >= n, n - self.size[others], 0)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), group, others[gain.argmax()])
        if best[1] is None:
            return False
        to, back = self.bin[best[2]], best[2]
        self._put(back, source)
        for i in best[1]:
            self._put(i, to)
        return True

    def search(self, patience: int = PATIENCE) -> None:
        """Empty sequences by exchanges, the emptiest first, until the fewest possible or ``patience`` runs out."""
        fewest, failed, tries = -(-int(self.size.sum()) // self.limit), set(), 0
        while (self.free < self.limit).sum() > fewest and tries < patience:
            candidates = np.where(self.free < self.limit, self.free, -1)
            candidates[list(failed)] = -1
            source = int(candidates.argmax())
            if candidates[source] <= 0:
                break
            before = self.free[source]
            while self.free[source] < self.limit and self._improve(source):
                pass
            if self.free[source] < self.limit:
                failed = {source} if self.free[source] > before else failed | {source}
                tries += 1


def pack(lengths: np.ndarray, limit: int = LIMIT) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; offsets leave no gap."""
    bins = Bins(np.asarray(lengths, dtype=np.int64), limit)
    bins.best_fit()
    bins.search()
    order = np.argsort(bins.bin, kind="stable")
    ends, held = np.cumsum(bins.size[order]), bins.bin[order]
    starts = ends - bins.size[order]
    new = np.ones(len(held), dtype=bool)
    new[1:] = held[1:] != held[:-1]
    offsets = np.empty(len(held), dtype=np.int64)
    offsets[order] = starts - starts[new][np.cumsum(new) - 1] if len(held) else starts
    return bins.bin, offsets


def _pack_group(rows: pd.DataFrame) -> pd.DataFrame:
    held, offsets = pack(rows["length"].to_numpy())
    return rows.assign(sequence_id=rows["deal"].astype("int64") * 2**32 + held, offset=offsets).drop(columns="deal")


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  Rows that repeat are packed
    each on its own; null texts are empty; an empty table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer_path).checkpoint()  # also fixes which piece is in which group
    groups = -(-pieces.count() // GROUP) or 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int"))
    return dealt.groupBy("deal").applyInPandas(_pack_group, f"{PIECES}, sequence_id long, offset long")
