"""Find and remove passages of benchmark items in training texts with a suffix automaton.

The automaton knows every run of words in any item.  A text is read through it once, word by word; its state always
stands for the longest run that ends at the word and occurs in an item.  Where that run is long enough, or holds a whole
short item, its words are contaminated.  Words are runs of letters and digits, A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.words import NOT_LETTERS, hashed_words, portions, text_buffer, word_bounds
from tidemart.session import shared_dir

LENGTH = 10  # words in a run that count as taken from an item
COVERAGE = 0.5  # share of contaminated words above which a text is dropped
BLOCK = 100_000  # words of items in one automaton, which every task holds in memory
SPANS = "array<struct<first:long,last:long>>"


class Automaton:
    """A generalised suffix automaton over items given as (name, word numbers, whether these are the whole item).

    A state stands for runs of words that occur at the same places in the items: ``moves`` leads on by word, ``length``
    is that of the longest run, and ``link`` the state of its longest suffix that occurs elsewhere too.
    """

    def __init__(self, items: Sequence[tuple[str, list[int], bool]], least: int = LENGTH):
        self.least = least
        self.moves: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        for _, words, _ in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.run = list(range(len(self.moves)))  # the state of the last ``least`` words of each state's runs
        self.short = [0] * len(self.moves)  # the nearest suffix (or the state itself) that holds a whole short item
        self.names: dict[int, set[str]] = {}  # items by the state of their runs of ``least`` words
        self.whole: dict[int, set[tuple[int, str]]] = {}  # (words, name) of short items by state
        order = sorted(range(1, len(self.moves)), key=self.length.__getitem__)
        for state in order:
            if self.length[self.link[state]] >= least:
                self.run[state] = self.run[self.link[state]]
        for name, words, is_whole in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.moves[state][word]
                if n >= least:
                    self.names.setdefault(self.run[state], set()).add(name)
            if is_whole and 0 < len(words) < least:
                self.whole.setdefault(state, set()).add((len(words), name))
        for state in order:
            self.short[state] = state if state in self.whole else self.short[self.link[state]]
        self.shortest = min([least, *(n for found in self.whole.values() for n, _ in found)])

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.moves) - 1

    def _split(self, before: int, word: int, after: int) -> int:
        """A state for those runs of ``after`` that are no longer than ``before``'s longest and the word."""
        copy = self._state(self.length[before] + 1, dict(self.moves[after]), self.link[after])
        while before != -1 and self.moves[before].get(word) == after:
            self.moves[before][word] = copy
            before = self.link[before]
        self.link[after] = copy
        return copy

    def _extend(self, last: int, word: int) -> int:
        """The state of a run of the item so far and the word; ``last`` is the state before the word."""
        known = self.moves[last].get(word)
        if known is not None:  # another item has this run
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.moves[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def read(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(place, length, items) for every run of ``least`` words and every short item that ends at the place."""
        state = held = 0
        for at, word in enumerate(words):
            while state and word not in self.moves[state]:
                state = self.link[state]
                held = self.length[state]
            state = self.moves[state].get(word, 0)
            held = held + 1 if state else 0
            if held >= self.least:
                yield at, self.least, self.names[self.run[state]]
            up = self.short[state]
            while up:
                for n, name in self.whole[up]:
                    if n <= held:
                        yield at, n, {name}
                up = self.short[self.link[up]]


class Matcher:
    """The automaton of a block of items, with their vocabulary and pairs of words to pass over other text quickly."""

    def __init__(self, items: Sequence[tuple[str, np.ndarray, bool]], least: int = LENGTH):
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words, _ in items)]))
        numbers = [(name, np.searchsorted(self.vocabulary, words), whole) for name, words, whole in items]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(self._pairs(at) for _, at, _ in numbers)]))
        self.automaton = Automaton([(name, at.tolist(), whole) for name, at, whole in numbers], least)

    def _pairs(self, at: np.ndarray) -> np.ndarray:
        return at[:-1] * len(self.vocabulary) + at[1:]

    def find(self, words: np.ndarray, first: np.ndarray) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """Per row with hits: disjoint spans of its words, as (first, after the last), and the items found."""
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        if not len(self.vocabulary) or not len(words):
            return found
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        joined = np.zeros(len(words) + 1, dtype=bool)  # the word and the one before it stand together in an item
        both = np.flatnonzero(known[1:] & known[:-1]) + 1
        pairs = at[both - 1] * len(self.vocabulary) + at[both]
        if len(self.pairs):
            joined[both] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        joined[first] = False
        starts = np.flatnonzero(known & ~joined[:-1])
        # A run of joined words ends before the next word that is not joined to it.
        breaks = np.flatnonzero(~joined)
        stops = breaks[np.searchsorted(breaks, starts, side="right")]
        long = stops - starts >= self.automaton.shortest
        starts, stops = starts[long], stops[long]
        rows = np.searchsorted(first, starts, side="right") - 1
        for row, start, stop in zip(rows.tolist(), starts.tolist(), stops.tolist(), strict=True):
            for place, n, names in self.automaton.read(at[start:stop].tolist()):
                spans, items = found.setdefault(row, ([], set()))
                items |= names
                end = start + place + 1 - int(first[row])
                begin = end - n
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, end))
        return found


def _item_words(least: int, piece: int):
    """A function for ``mapInArrow``: items as hashed words, long ones in pieces that share their edges."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hashed_words(batch["text"], NOT_LETTERS)
            rows = []
            for name, a, b in zip(batch["item"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                rows += [{"item": name, "whole": b - a <= piece, "n": min(b, i + piece) - i, "words": words[i:min(b, i + piece)].tobytes()}
                         for i in range(a, max(a + 1, b - least + 1), piece - least + 1) if b > a]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("item", pa.string()), ("whole", pa.bool_()), ("n", pa.int64()), ("words", pa.binary())]))

    return cut


def matchers(items: DataFrame, least: int = LENGTH, block: int = BLOCK) -> Iterator[Matcher]:
    """Automata that together know all ``items`` (``item_id, text``), each of about ``block`` words.

    Items without words are in none; rows that share an id are one item with several texts.
    """
    shared_dir(items.sparkSession)
    pieces = (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
              .mapInArrow(_item_words(least, max(block // 10, 2 * least)), "item string, whole boolean, n long, words binary").checkpoint())
    blocks = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // block)
    for k in range(max(1, blocks)):
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(max(1, blocks))) == k).toArrow().to_pylist()
        yield Matcher([(r["item"], np.frombuffer(r["words"], np.uint64), r["whole"]) for r in rows], least)


def _merge(old: list[dict], new: list[tuple[int, int]]) -> list[dict]:
    merged: list[list[int]] = []
    for begin, end in sorted([*((s["first"], s["last"]) for s in old), *new]):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([begin, end])
    return [{"first": a, "last": b} for a, b in merged]


def find_passages(docs: DataFrame, items: DataFrame, least: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """``docs`` with ``n_words``, the ``spans`` of contaminated words, as [first, last), and the ``items`` found there.

    A run of ``least`` words of an item counts, and an item that is shorter as a whole.  Null texts have no words.  Other
    columns are kept, but those named like the new ones are replaced.  Where the items need several automata, the
    documents pass them one after the other, so tasks never hold more than one.
    """
    context = docs.sparkSession.sparkContext
    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    found = docs.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")})

    def passing(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in portions(whole):
                    words, first = hashed_words(batch["text"], NOT_LETTERS)
                    spans, names = batch["spans"].to_pylist(), batch["items"].to_pylist()
                    for row, (new, held) in shared.value.find(words, first).items():
                        spans[row], names[row] = _merge(spans[row], new), sorted({*names[row], *held})
                    columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                    columns |= {"n_words": pa.array(np.diff(first)), "spans": pa.array(spans, span),
                                "items": pa.array(names, pa.list_(pa.string()))}
                    yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        return run

    for k, matcher in enumerate(matchers(items, least, block)):
        if k:
            found = found.checkpoint()
        found = found.mapInArrow(passing(context.broadcast(matcher)), found.schema)
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their spans and what stands between these."""
    for whole in batches:
        for batch in portions(whole):
            data, offsets = text_buffer(batch["text"])
            starts, stops, first = word_bounds(data, offsets, NOT_LETTERS)
            texts = []
            for row, (text, spans) in enumerate(zip(batch["text"], batch["spans"].to_pylist(), strict=True)):
                if not spans:
                    texts.append(text.as_py())
                    continue
                at, kept = int(offsets[row]), []
                for span in spans:
                    kept.append(data[at:starts[first[row] + span["first"]]].tobytes())
                    at = int(stops[first[row] + span["last"] - 1])
                texts.append(b"".join([*kept, data[at:offsets[row + 1]].tobytes()]).decode())
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def remove_passages(docs: DataFrame, items: DataFrame, least: int = LENGTH, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the items' passages; a document that consists of them by more than ``coverage`` is dropped.

    Texts without a passage stay as they are, null ones too.
    """
    found = find_passages(docs, items, least)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    kept = found.where((F.col("n_words") == 0) | (hit <= coverage * F.col("n_words")))
    return kept.mapInArrow(_cut, kept.schema).select(*docs.columns)
