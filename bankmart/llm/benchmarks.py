"""Find and remove passages of benchmark items in training documents."""

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.words import unpacked

# Word bytes are 0-9, a-z and everything beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split(b" ")


class SuffixAutomaton:
    """All substrings of several word sequences, with the sequences that hold them.

    ``find`` streams a text's words through the automaton and tracks the
    longest suffix read so far that some item contains.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.size = size
        self.next, self.link, self.length = [{}], [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items = [set() for _ in self.next]
        self.short = [[] for _ in self.next]       # (length, item) of items under ``size`` words
        for item, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                up = state
                while up > 0 and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
            if 0 < len(words) < size:
                self.short[state].append((len(words), item))
        # For each state, the one that holds its suffix of exactly ``size`` words, and
        # every short item that ends there.
        self.window = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.window[state] = state if self.length[up] < size else self.window[up]
            self.short[state] = self.short[state] + self.short[up]

    def _new(self, length: int, link: int, edges: dict) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state right after ``state`` by ``word``, cloned if it also holds longer strings."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def find(self, words: list[bytes]) -> tuple[int, list[list[int]], set[str]]:
        """Word count, merged ``[start, end)`` word spans of all windows found, and their items."""
        edges, link, length, size = self.next, self.link, self.length, self.size
        window, short = self.window, self.short
        spans, items = [], set()
        state = matched = position = 0
        for word in words:
            if not word:                      # between two separators
                continue
            position += 1
            target = edges[state].get(word)
            if target is None:
                while state and target is None:
                    state = link[state]
                    target = edges[state].get(word)
                matched = length[state]
                if target is None:
                    continue
            state = target
            matched += 1
            reach = 0
            if matched >= size:
                reach = size
                items |= self.items[window[state]]
            if short[state]:
                for count, item in short[state]:
                    if count <= matched:
                        reach = max(reach, count)
                        items.add(item)
            if reach:
                start = position - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, position])
        return position, spans, items


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """The same words in sorted spans that do not touch."""
    merged = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def _cut(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    words = [match.span() for match in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return "".join(kept) + text[at:]


def _automata(benchmark: DataFrame, size: int, block_words: int) -> list[SuffixAutomaton]:
    """One automaton for each block of about ``block_words`` words of benchmark text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / 6 / block_words))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    return [SuffixAutomaton([(row.item, [w for w in _words(row.text.encode()) if w])
                             for row in items.where(block == i).collect()], size)
            for i in range(count)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                            block_words: int = 1_000_000) -> DataFrame:
    """Mark document words that lie in a passage of ``size`` words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z folded.
    An item shorter than ``size`` words counts as one passage; an item without
    words never matches. Adds ``n_words``, ``n_hit`` (words inside passages),
    ``items`` (ids with passages found, as sorted distinct text; a NULL id is
    empty text) and ``clean_text`` (the text without those passages). NULL and
    empty texts have no words; a NULL text stays NULL.

    Each task streams its documents once through a suffix automaton of the
    items. Automata hold about ``block_words`` benchmark words each: a larger
    benchmark is split over several, and their findings are merged.
    """
    automata = _automata(benchmark, size, block_words)

    # A single function, so that each task needs one Python worker.
    @F.arrow_udf("struct<n_words: long, n_hit: long, items: array<string>, clean: string>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in (text.as_py() for text in texts.fill_null("")):
            words, spans, items, count = _words(text.encode()), [], set(), 0
            for automaton in automata:
                count, found, held = automaton.find(words)
                spans += found
                items |= held
            spans = _merged(spans)
            rows.append({"n_words": count, "n_hit": sum(end - start for start, end in spans), "items": sorted(items),
                         "clean": _cut(text, spans) if spans else None})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                                         ("clean", pa.string())]))

    # Spark may run a deterministic function once more for each filter on its results, in a further worker.
    found = find.asNondeterministic()("text")
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return unpacked(rows, docs.columns, {
        "n_words": F.col("found.n_words"), "n_hit": F.col("found.n_hit"), "items": F.col("found.items"),
        "clean_text": F.coalesce("found.clean", "row.text")})
