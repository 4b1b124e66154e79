"""Remove passages that an earlier document already holds.

Texts are parsed by recompression: runs of equal words and pairs of neighbours
are joined into phrases, then phrases into longer ones. A phrase is named by a
hash of its words and joins its neighbour by their names alone, so every task
gives the same name to the same phrase without exchanging tables of names, and
equal passages get equal phrases everywhere but near their ends. Each window of
words is filed under one phrase well inside it. Only windows under the same
phrase are compared, and one shuffled row holds all neighbouring windows that
share theirs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.words import POWERS, document_key, hashed_words, mix, unpacked, window_hashes

_NONE = np.uint64(2 ** 64 - 1)

# Windows that a task compares among themselves before it sends the rest on.
BATCH_WINDOWS = 2_000_000

# A run of windows, in few bytes, as most of the shuffle consists of them. ``filed`` holds the first word's
# position above 32 bits of the key. ``run`` is made of 4-byte numbers: the mark of the text, then the hash of each
# window in two of them, or only the number of windows if they are settled. Keys only bring windows
# together, which are then compared by their whole hashes. Spark stores the bytes of ``run`` right behind
# ``doc``, so what repeats from row to row (size, document and mark) stands together and compresses well.
_ROWS = "filed long, run binary, doc long"
_LOW = 2 ** 32 - 1


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each range ``[start, end)``."""
    up, down = POWERS.to(len(values) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[:len(values)])])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _joined(names: np.ndarray) -> np.ndarray:
    """Whether each symbol joins the next: equal ones form runs, others pair by one bit of their names."""
    left = names >> np.uint64(63) == 1
    return (names[:-1] == names[1:]) | (left[:-1] & ~left[1:])


def _phrases(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Second-level phrases with the words that decide them: ``(starts, ends, keys)``.

    A range reaches over the neighbouring first-level phrases and one word more
    on both sides. The same words therefore hold the same phrase wherever they
    stand. Phrases too close to the ends of their text are left out.
    """
    inner = bounds[(bounds > 0) & (bounds < len(words))]
    cut = np.ones(len(words) + 1, bool)
    cut[1:-1] = ~_joined(words)
    cut[inner] = True
    edges = np.flatnonzero(cut)                      # first-level phrases lie between edges
    names = _range_hashes(words, edges[:-1], edges[1:])
    cut = np.ones(len(names) + 1, bool)
    cut[1:-1] = ~_joined(names)
    cut[np.searchsorted(edges, inner)] = True
    tops = np.flatnonzero(cut)
    first, last = tops[:-1] - 1, tops[1:] + 1        # one phrase more on each side
    usable = (first >= 0) & (last < len(edges))
    first, last, tops = first[usable], last[usable], tops[:-1][usable]
    starts, ends = edges[first] - 1, edges[last] + 1
    text = np.searchsorted(bounds, edges[tops], "right")
    usable = (starts >= bounds[text - 1]) & (ends <= bounds[np.minimum(text, len(bounds) - 1)])
    starts, ends = starts[usable], ends[usable]
    return starts, ends, _range_hashes(words, starts, ends)


def _windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """For each window inside one text: its text, start, hash, and the key it is filed under."""
    hashes = window_hashes(words, size)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(hashes)]
    inside = np.arange(len(hashes)) + size <= bounds[texts + 1]
    lengths, keys = np.full(len(words), size + 1), np.full(len(words), _NONE)
    starts, ends, names = _phrases(words, bounds)
    lengths[starts], keys[starts] = ends - starts, names
    best = np.full(len(hashes), _NONE)
    for offset in range(size - 4):                   # a deciding range has at least five words
        part = slice(offset, offset + len(hashes))
        np.minimum(best, np.where(lengths[part] <= size - offset, keys[part], _NONE), out=best)
    best = np.where(best == _NONE, hashes, best)     # no phrase well inside: filed under itself
    at = np.flatnonzero(inside)
    return texts[at], at - bounds[texts[at]], hashes[at], best[at]


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs in which all columns stay the same."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(new)))


def _held_before(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows a smaller document of this batch also holds."""
    order = np.lexsort((docs, windows))
    starts, counts = _runs(windows[order])
    result = np.empty(len(windows), bool)
    result[order] = docs[order] > np.repeat(docs[order][starts], counts)
    return result


def _table(key, doc, place, count, checks=None) -> pa.RecordBatch:
    """Rows to send on; ``checks`` holds each window's hash, or None for settled windows."""
    sizes = np.full(len(key), 2) if checks is None else 1 + 2 * count
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    numbers = np.empty(offsets[-1], np.uint32)
    first = np.zeros(len(numbers), bool)
    first[offsets[:-1]] = True
    numbers[first] = place >> 32
    numbers[~first] = count if checks is None else checks.view(np.uint32)
    runs = pa.Array.from_buffers(pa.binary(), len(key), [
        None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(numbers)])
    return pa.RecordBatch.from_arrays(
        [pa.array(place << 32 | key.view(np.int64) & _LOW), runs, pa.array(doc)], ["filed", "run", "doc"])


def _unpacked_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All numbers in ``runs``, and for each row where its own start, how many windows it has and if they are settled."""
    runs = runs.cast(pa.binary())
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int32)[runs.offset:runs.offset + len(runs) + 1] // 4
    numbers = np.frombuffer(data, np.uint32, offsets[-1])
    starts, lengths = offsets[:-1], np.diff(offsets)
    settled = lengths == 2
    return numbers, starts, np.where(settled, numbers[starts + 1], lengths // 2).astype(np.int32), settled


def _file_windows(size: int):
    """Task that files the windows of its texts and settles what it can by itself."""
    def send(parts: list) -> Iterator[pa.RecordBatch]:
        doc, place, window, key = map(np.concatenate, zip(*parts))
        settled = _held_before(window, doc)
        for done in (True, False):
            at = np.flatnonzero(settled == done)
            if len(at):
                d, p, k = doc[at], place[at], mix(doc[at].view(np.uint64)) if done else key[at]
                starts, counts = _runs(d, k, p - np.arange(len(p)))
                yield _table(k[starts], d[starts], p[starts], counts, None if done else window[at])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            docs, marks = batch["doc"].to_numpy(), batch["mark"].to_numpy()
            for row, words, bounds in hashed_words(batch["text"]):
                if len(words) < size:
                    continue
                texts, starts, window, key = _windows(words, bounds, size)
                if len(texts):
                    parts.append((docs[row + texts], marks[row + texts] + starts, window, key))
                    held += len(texts)
                if held >= BATCH_WINDOWS:
                    yield from send(parts)
                    parts, held = [], 0
        if parts:
            yield from send(parts)
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task over rows sorted by key and document: the runs of windows that a smaller document holds.

    What it remembers from one batch to the next are the distinct windows of one key.
    """
    last_key, known, known_docs = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        filed, doc = batch["filed"].to_numpy(), batch["doc"].to_numpy()
        numbers, first, count, settled = _unpacked_runs(batch["run"])
        key, place = filed & _LOW, numbers[first].astype(np.int64) << 32 | filed >> 32
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[settled]), pa.array(place[settled]), pa.array(count[settled])], ["doc", "place", "count"])
        shared = np.zeros(len(key), bool)
        shared[1:] = key[1:] == key[:-1]
        shared[:-1] |= shared[1:]
        shared |= (key == key[-1]) | (key == (key[0] if last_key is None else last_key))
        at = np.flatnonzero(shared & ~settled)
        row = np.repeat(at, count[at])
        step = np.arange(len(row)) - np.repeat(np.cumsum(count[at]) - count[at], count[at])
        low = first[row] + 1 + 2 * step
        window = numbers[low + 1].astype(np.uint64) << np.uint64(32) | numbers[low]
        docs = doc[row]
        before = _held_before(np.concatenate([known, window]), np.concatenate([known_docs, docs]))[len(known):]
        found, where = row[before], (place[row] + step)[before]
        if len(found):
            starts, counts = _runs(doc[found], where - np.arange(len(where)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[found][starts]), pa.array(where[starts]), pa.array(counts.astype(np.int32))],
                ["doc", "place", "count"])
        mine = key[row] == key[-1]
        carried = key[-1] == last_key
        window = np.concatenate([known, window[mine]]) if carried else window[mine]
        docs = np.concatenate([known_docs, docs[mine]]) if carried else docs[mine]
        order = np.lexsort((docs, window))
        starts, _ = _runs(window[order])
        last_key, known, known_docs = key[-1], window[order][starts], docs[order][starts]


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove each word covered by ``size`` consecutive words that a document with a smaller id holds.

    Words are runs without ``[\\x20\\x09-\\x0D]``, compared as they are. Windows are
    judged on the input texts, so a passage stays only in the first document
    that holds it. Returns the input columns with ``text`` replaced by the words
    that stay, joined by single blanks, plus ``n_words`` and ``n_removed``.

    A NULL text has no words. Rows that repeat a ``doc_id`` never count as earlier
    than each other, and each keeps its own words.

    A task first compares its own texts and sends on only the first holder of
    each window. A passage that a third of all documents hold so reaches the
    shuffle about once per task.
    """
    # Rows of one id are told apart by 31 bits of their text's hash, above the word position.
    mark = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 33), 32)
    codec = "zstd"

    @F.arrow_udf("struct<size: long, bytes: binary>")
    def pack(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.binary())
        dense = pa.Codec(codec, compression_level=9)
        return pa.StructArray.from_arrays(
            [pa.array([len(text.as_buffer()) for text in texts], pa.int64()),
             pa.array([dense.compress(text.as_buffer(), asbytes=True) for text in texts], pa.binary())], ["size", "bytes"])

    # Texts travel compressed to the passages found in them.
    others = [name for name in docs.columns if name.lower() != "text"]
    rows = docs.select(document_key().alias("doc"), mark.alias("mark"), F.struct(*others).alias("row"), pack("text").alias("packed"))
    filed = (docs.select(document_key().alias("doc"), mark.alias("mark"), "text")
             .mapInArrow(_file_windows(size), _ROWS))
    key = F.col("filed").bitwiseAND(_LOW)
    spans = (filed.repartition(key).sortWithinPartitions(key, "doc")
             .mapInArrow(_compare, "doc long, place long, count int")
             .select(F.col("doc").alias("span_doc"),
                     F.shiftleft(F.shiftright("place", 32), 32).alias("span_mark"),
                     F.col("place").bitwiseAND(2 ** 32 - 1).cast("int").alias("start"), "count")
             .groupBy("span_doc", "span_mark")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def keep(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
        result = []
        for text, start, count in zip(texts.to_pylist(), starts, counts):
            words = pa.decompress(text["bytes"], text["size"], codec, asbytes=True).split()
            total = len(words)
            if start.is_valid:
                first = start.values.to_numpy()
                change = np.bincount(first, minlength=total + 1) - np.bincount(
                    first + count.values.to_numpy() + size - 1, minlength=total + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:total] == 0)]
            result.append({"text": b" ".join(words).decode(), "n_words": total, "n_removed": total - len(words)})
        return pa.array(result, pa.struct([("text", pa.string()), ("n_words", pa.int64()),
                                           ("n_removed", pa.int64())]))

    kept = (rows.join(spans, (F.col("doc") == F.col("span_doc")) & (F.col("mark") == F.col("span_mark")), "left")
            .select("row", keep("packed", "starts", "counts").alias("kept")))
    return unpacked(kept, docs.columns, {
        name: F.col("kept")[name] for name in ("text", "n_words", "n_removed")})
