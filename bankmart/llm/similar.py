"""Link documents whose word shingles overlap, by signatures of feature partitions.

Two sets are similar only if few elements differ. The feature domain is
partitioned, finer for larger sets; each part a set fills gives one signature, a
hash of what the set holds there. Differing elements spoil at most as many parts,
so similar sets of one size band share signatures, and enough of each set's
signatures are enumerated, in one order for all, that they share one of those.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.components import connected_components, spanning
from bankmart.llm.store import written
from bankmart.llm.words import document_key, hashed_words, mix, unpacked, window_hashes
from bankmart.session import checkpoint_root, lean_steps

# Size bands start at powers of two; sets below 64 elements use every element as a part.
SMALL_BANDS = 6

# Documents are compared in tiles of about so many set elements.
TILE = 16_384

# Frequent shingles are counted in runs of texts with about so many shingles.
RUN = 2_000_000


def _whole_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie inside one text, and that text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hashes = window_hashes(words, size)
    owner = owner[:len(hashes)]
    full = np.arange(len(hashes)) + size <= bounds[owner + 1]
    return hashes[full], owner[full]


def _sort_runs(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort each ``values[bounds[i]:bounds[i + 1]]`` in place, much faster than all of them by two keys."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks ``(row, shingles, bounds)``: sorted distinct hashes of ``size`` words for each text.

    A text with fewer words, but not none, has one shingle of all of them.
    """
    for row, words, bounds in hashed_words(texts, lower=True):
        counts = np.diff(bounds)
        values, owners = ([column] for column in _whole_windows(words, bounds, size))
        for text in np.flatnonzero((counts > 0) & (counts < size)):
            part = words[bounds[text]:bounds[text + 1]]
            values.append(window_hashes(part, len(part)) + np.uint64(len(part)))
            owners.append([text])
        values, owners = np.concatenate(values), np.concatenate(owners).astype(np.int64)
        order = np.argsort(owners, kind="stable")
        values, owners = values[order], owners[order]
        _sort_runs(values, np.searchsorted(owners, np.arange(len(counts) + 1)))
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        values, owners = values[new], owners[new]
        yield row, values, np.searchsorted(owners, np.arange(len(counts) + 1))


def most_differences(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many elements may be in one of two similar sets but not in both, given one set's size."""
    partner = sizes * 100 // percent
    return (sizes + partner) * (100 - percent) // (100 + percent)


def _parts(band: np.ndarray) -> np.ndarray:
    """How many parts sets of a band divide the domain into.

    Few parts hold more elements each, so documents that share only a passage seldom
    agree in one. There must still be more filled parts than elements may differ; the
    surplus covers the chance in how elements spread.
    """
    top = 2.0 ** (band + 1)
    return (top * (0.4 + 2.8 / np.sqrt(top))).astype(np.uint64)


def _rare_first(names: np.ndarray, frequent: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The names of each text in order, those that are not ``frequent`` before the others."""
    before = np.concatenate([[0], np.cumsum(~frequent)])       # rare names before each place
    middle = bounds[:-1] + np.diff(before[bounds])             # where the frequent ones of each text start
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rare = before[:-1] - before[bounds[text]]
    within = np.arange(len(names)) - bounds[text]
    ordered = np.empty_like(names)
    ordered[np.where(frequent, middle[text] + within - rare, bounds[text] + rare)] = names
    _sort_runs(ordered, np.append(np.stack([bounds[:-1], middle], axis=1).ravel(), bounds[-1]))
    return ordered


class Members:
    """Tells which hashes are in a sorted set; most others are ruled out by their leading bits, without a search."""

    def __init__(self, values: np.ndarray, bits: int = 22):
        self.values, self.shift = values, np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[values >> self.shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        found = self.seen[hashes >> self.shift]
        likely = hashes[found]
        if len(likely):
            place = np.minimum(np.searchsorted(self.values, likely), len(self.values) - 1)
            found[found] = self.values[place] == likely
        return found


def _signatures(shingles, bounds, chosen, band, percent, common: Members) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the ``chosen`` texts in their ``band``: ``(text, signature)``."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = chosen[owner]
    values, owner = shingles[inside], owner[inside]
    if not len(values):
        return owner, values
    level = band[owner].astype(np.uint64)
    # A part is a range of hashes, and the elements are sorted, so each part is one run.
    half = np.uint64(32)
    part = np.where(level < SMALL_BANDS, values, ((values >> half) * _parts(band)[owner]) >> half)
    new = np.ones(len(values), bool)
    new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    names = mix(np.add.reduceat(mix(values), starts) + level[starts])
    frequent = np.logical_and.reduceat(common.find(values), starts)
    owner = owner[starts]
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
    names = _rare_first(names, frequent, bounds)
    needed = most_differences(sizes, percent)[owner] + 1
    kept = np.arange(len(owner)) - bounds[owner] < needed
    return owner[kept], names[kept]


def _common_shingles(docs: DataFrame, size: int, most: int) -> np.ndarray:
    """The shingles that all texts hold most often; they only order the signatures.

    Tasks count run by run and pass on what a run holds at least four times.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(held: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 4
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["s", "n"])

        held = []
        for batch in batches:
            for _, words, bounds in hashed_words(batch["text"], lower=True):
                held.append(_whole_windows(words, bounds, size)[0])
                if sum(map(len, held)) >= RUN:
                    yield frequent(held)
                    held = []
        if held:
            yield frequent(held)

    found = (docs.select("text").mapInArrow(count, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "s").limit(most).select("s").toArrow())
    return np.sort(found["s"].to_numpy().view(np.uint64))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by signature and document: those of signatures that several documents have."""
    held, last, first = None, None, None             # the row before, its signature, that one's first document
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[name].to_numpy() for name in ("signature", "doc")]
        if held is not None:
            columns = [np.concatenate([[old], new]) for old, new in zip(held, columns)]
        signature, doc = columns
        new = np.ones(len(signature), bool)
        new[1:] = signature[1:] != signature[:-1]
        starts = np.flatnonzero(new)
        firsts = doc[starts][np.cumsum(new) - 1]
        same = signature == last
        if last is not None:
            firsts = np.where(same, first, firsts)
        shared = ~new
        shared[:-1] |= ~new[1:]
        if last is not None:
            shared |= same & (doc != first)
        done = slice(0, len(doc) - 1)                # the last row waits for what follows it
        yield pa.RecordBatch.from_arrays(
            [pa.array(column[done][shared[done]]) for column in (*columns, firsts)],
            ["signature", "doc", "first"])
        held = [column[-1] for column in columns]
        tail = shared[-1]
        last, first = signature[-1], firsts[-1]
    if held is not None and tail:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*held, first)],
                                         ["signature", "doc", "first"])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """How many elements lie in each of a power of two of even hash ranges, about four on average."""
    bits = max(5, int(len(shingles)).bit_length() - 2)
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=2 ** bits)
    return np.minimum(counts, 255).astype(np.uint8)


def least_differences(a: np.ndarray, b: np.ndarray) -> int:
    """A number of elements that the sets of two sketches differ in at least."""
    if len(a) > len(b):
        a, b = b, a
    merged = b.reshape(len(a), -1).sum(axis=1, dtype=np.int64)
    return int(np.abs(merged - a).sum())


def sketches_allow(x: np.ndarray, y: np.ndarray, limit: float) -> bool:
    """Whether the sets of two sketches may have a Jaccard distance of ``limit`` or less."""
    if x.max() == 255 or y.max() == 255:              # a full count hides elements
        return True
    different = least_differences(x, y)
    total = int(x.sum(dtype=np.int64) + y.sum(dtype=np.int64)) + different
    return 2 * different <= (limit + 1e-9) * total


def _packed(shingles: np.ndarray) -> bytes:
    """The leading 40 bits of each hash, enough to tell the elements of two sets apart."""
    return (shingles >> np.uint64(24)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpacked(value) -> np.ndarray:
    parts = np.frombuffer(value, np.uint8).reshape(-1, 5)
    return np.pad(parts, ((0, 0), (3, 0))).view(">u8").ravel().astype(np.uint64)


def _compared(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], sketches: DataFrame, percent: int) -> DataFrame:
    """``a, b, distance, similar`` of the pairs ``a, b, limit`` not further apart than their limit.

    The distance is 1 less the Jaccard similarity. Sketches rule most other pairs
    out, and only documents of the rest get whole sets. ``sketches`` hold ``doc, value``, and so
    do the sets that ``sets_of`` makes for the documents ``doc`` it is given.
    """
    def joined(pairs: DataFrame, sides: DataFrame) -> DataFrame:
        left, right = (sides.select(F.col("doc").alias(x), F.col("value").alias(f"value_{x}")) for x in "ab")
        return pairs.join(left, "a").join(right, "b").select("a", "b", "limit", "value_a", "value_b")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [sketches_allow(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8), limit)
                    for x, y, limit in zip(batch["value_a"], batch["value_b"], batch["limit"].to_numpy())]
            yield batch.select(["a", "b", "limit"]).filter(pa.array(good, pa.bool_()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance, similar = np.ones(batch.num_rows), np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch["value_a"], batch["value_b"])):
                x, y = _unpacked(x.as_buffer()), _unpacked(y.as_buffer())
                both = len(np.intersect1d(x, y, assume_unique=True))
                either = len(x) + len(y) - both
                distance[i], similar[i] = 1 - both / either, 100 * both >= percent * either
            near = pa.array(distance <= batch["limit"].to_numpy() + 1e-9)
            yield pa.RecordBatch.from_arrays(
                [column.filter(near) for column in (batch["a"], batch["b"], pa.array(distance), pa.array(similar))],
                ["a", "b", "distance", "similar"])

    likely = joined(pairs, sketches).mapInArrow(sift, "a long, b long, limit double").checkpoint()
    sets = sets_of(likely.select(F.explode(F.array("a", "b")).alias("doc")))
    return joined(likely, sets).mapInArrow(measure, "a long, b long, distance double, similar boolean").checkpoint()


def _apart(shared: DataFrame, stars: DataFrame, groups: DataFrame) -> DataFrame:
    """``signature, doc, group`` of signatures whose documents are still in several groups.

    Copies of their centre are left to it. Only rows of documents that are not known to
    be in the group of the signature's first one tell which signatures may be split.
    """
    known = (groups.select(F.col("node").alias("doc"), F.col("component").alias("group"))
             .join(stars.select(F.col("a").alias("doc"), F.col("b").alias("center"), "distance"), "doc", "left"))
    placed = (shared.select("signature", "doc", "first").join(known, "doc", "left")
              .where(F.coalesce(F.col("distance") > 0, F.lit(True))))
    loose = (placed.where((F.col("doc") != F.col("first")) & ~F.col("center").eqNullSafe(F.col("first")))
             .select("signature").distinct())
    placed = written(placed.select("signature", "doc", F.coalesce("group", "doc").alias("group"))
                     .join(loose, "signature"), "loose")
    several = (placed.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where(F.col("low") != F.col("high")).select("signature"))
    return placed.join(several, "signature")


def _tiles(docs: DataFrame) -> DataFrame:
    """``doc, group, tile`` of ``doc, size, group, family``: tiles of about ``TILE`` elements of one family.

    A group that fills a tile has tiles of its own, as its documents need no comparison
    with each other; smaller groups of the family share tiles.
    """
    # Each document counts for some elements more, which bounds how many small ones meet in a tile.
    groups = docs.groupBy("family", "group").agg(F.sum(F.col("size") + TILE // 256).alias("elements"))
    groups = groups.withColumn("own", F.when(F.col("elements") >= TILE, F.col("group")))
    counts = groups.groupBy(F.col("family").alias("of"), F.col("own").alias("owned")).agg(
        F.ceil(F.sum("elements") / TILE).alias("tiles"))
    place = (groups.join(counts, (F.col("family") == F.col("of")) & F.col("own").eqNullSafe(F.col("owned")))
             .select("family", "group", "own", "tiles"))
    spread = F.pmod(F.xxhash64(F.coalesce(F.when(F.col("own").isNull(), F.col("group")), F.col("doc"))), F.col("tiles"))
    return docs.join(place, ["family", "group"]).select("doc", "group", F.xxhash64("family", "own", spread).alias("tile"))


def _overlaps(a: list[np.ndarray], b: list[np.ndarray], width: int = 1 << 16) -> np.ndarray:
    """How many elements each set of ``a`` shares with each set of ``b``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])) for sets in (a, b)]
    both = np.intersect1d(*[values for values, _ in sides])
    total = np.zeros((len(a), len(b)), np.int64)
    for start in range(0, len(both), width):
        part, found = both[start:start + width], []
        for (values, owner), sets in zip(sides, (a, b)):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            holds = np.zeros((len(sets), len(part)), np.float32)
            holds[owner[hit], place[hit]] = 1
            found.append(holds)
        total += (found[0] @ found[1].T).astype(np.int64)
    return total


def _across_groups(apart: DataFrame, families: DataFrame, sets_of: Callable[[DataFrame], DataFrame], sketches: DataFrame,
                   percent: int) -> DataFrame:
    """All links between documents of different groups that share a signature.

    Documents are compared tile by tile, so many that resemble each other without
    being linked make few rows. Sketches rule most tiles out before whole sets are made.
    """
    docs = (apart.select("doc", "group").distinct()
            .join(sketches.select("doc", "size"), "doc")
            .join(families.select(F.col("a").alias("doc"), F.col("b").alias("family")), "doc", "left"))
    tiles = _tiles(docs.withColumn("family", F.coalesce("family", "doc"))).checkpoint()
    held = (apart.select("signature", "doc").join(tiles, "doc").groupBy("signature", "tile")
            .agg(F.min("group").alias("low"), F.max("group").alias("high")))
    a, b = (held.select("signature", *[F.col(c).alias(f"{c}_{x}") for c in ("tile", "low", "high")]) for x in "ab")
    pairs = (a.join(b, "signature")
             .where((F.col("tile_a") <= F.col("tile_b")) & (F.least("low_a", "low_b") < F.greatest("high_a", "high_b")))
             .select("tile_a", "tile_b").distinct())

    def joined(pairs: DataFrame, values: DataFrame) -> DataFrame:
        full = tiles.join(values.select("doc", "value"), "doc").groupBy("tile").agg(F.collect_list(F.struct("doc", "group", "value")).alias("docs"))
        left, right = (full.select(F.col("tile").alias(f"tile_{x}"), F.col("docs").alias(x)) for x in "ab")
        return pairs.join(left, "tile_a").join(right, "tile_b")

    def columns(batch: pa.RecordBatch, row: int) -> list:
        """Ids, groups and values of the documents on either side."""
        docs = [batch[x][row].values for x in "ab"]
        return [column for side in docs for column in
                (side.field("doc").to_numpy(), side.field("group").to_numpy(), side.field("value"))]

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for row in range(batch.num_rows):
                _, group_a, a, _, group_b, b = columns(batch, row)
                a, b = ([np.frombuffer(x.as_buffer(), np.uint8) for x in side] for side in (a, b))
                good.append(any(sketches_allow(a[i], b[j], 1 - percent / 100)
                                for i, j in np.argwhere(group_a[:, None] != group_b)))
            yield batch.select(["tile_a", "tile_b"]).filter(pa.array(good, pa.bool_()))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_a, group_a, a, doc_b, group_b, b = columns(batch, row)
                a, b = ([_unpacked(x.as_buffer()) for x in side] for side in (a, b))
                both = _overlaps(a, b)
                either = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - both
                u, v = np.nonzero((100 * both >= percent * either) & (group_a[:, None] != group_b))
                yield pa.RecordBatch.from_arrays([pa.array(doc_a[u]), pa.array(doc_b[v])], ["u", "v"])

    likely = joined(pairs, sketches).mapInArrow(sift, "tile_a long, tile_b long").checkpoint()
    compared = likely.select(F.explode(F.array("tile_a", "tile_b")).alias("tile"))
    sets = sets_of(tiles.join(compared, "tile", "left_semi").select("doc"))
    # One Python worker does both steps.
    return joined(likely, sets).mapInArrow(lambda batches: spanning(linked(batches)), "u long, v long").checkpoint()


@lean_steps
def link_similar(docs: DataFrame, size: int = 5, percent: int = 75, most_common: int = 200_000) -> DataFrame:
    """Components of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Sets hold the distinct runs of ``size`` words, with A-Z folded; a text with
    fewer words is one shingle, and one without words has none and links with
    nothing. Returns the input columns plus ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. A NULL ``doc_id`` counts as the largest.
    Rows that repeat a ``doc_id`` share the component of that id, with the first
    text by hash standing for it.

    No link is lost. Every document is first compared with the first holder of
    the signatures it shares most, which joins groups of copies without forming
    their pairs. Documents of groups still apart that share a signature are then
    compared, tile by tile. Up to ``most_common`` frequent shingles, counted over all
    texts, only decide which signatures come first.
    """
    if percent < 50:
        raise ValueError("percent must be 50 or more: sets of more different sizes share no band")
    checkpoint_root(docs.sparkSession)
    texts = docs.select(document_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    common = _common_shingles(texts, size, most_common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = Members(common)
        for batch in batches:
            docs_of = batch["doc"].to_numpy()
            for row, shingles, bounds in shingle_sets(batch["text"], size):
                sizes = np.diff(bounds)
                band = np.frexp(np.maximum(sizes, 1))[1].astype(int) - 1
                near = sizes * 100 >= percent * 2 ** (band + 1)      # a larger partner may be in the next band
                for chosen, level in ((sizes > 0, band), ((sizes > 0) & near, band + 1)):
                    text, names = _signatures(shingles, bounds, chosen, level, percent, frequent)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names.view(np.int64)), pa.array(docs_of[row + text])], ["signature", "doc"])

    shared = written(texts.mapInArrow(sign, "signature long, doc long")
                     .repartition("signature").sortWithinPartitions("signature", "doc")
                     .mapInArrow(_shared, "signature long, doc long, first long"), "signatures")

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, bounds in shingle_sets(batch["text"], size):
                rows = batch.select(["doc", "place"]).slice(row, len(bounds) - 1)
                values = [sketch(shingles[start:end]).tobytes() for start, end in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.diff(bounds)), pa.array(values, pa.binary())],
                                                 ["doc", "place", "size", "value"])

    # Of texts with one id, the first by hash counts.
    place = F.xxhash64("text")
    wanted = shared.select("doc").distinct()
    sketches = (texts.withColumn("place", place).mapInArrow(outlined, "doc long, place long, size long, value binary")
                .join(wanted, "doc", "left_semi").groupBy("doc").agg(F.min_by(F.struct("size", "value"), "place").alias("first"))
                .select("doc", "first.*").checkpoint())

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([_packed(values[bounds[i]:bounds[i + 1]])
                         for _, values, bounds in shingle_sets(column, size) for i in range(len(bounds) - 1)],
                        pa.binary())

    def sets_of(needed: DataFrame) -> DataFrame:
        return (texts.join(needed.distinct(), "doc", "left_semi").groupBy("doc").agg(F.min_by("text", place).alias("text"))
                .select("doc", packed("text").alias("value")).checkpoint())

    # The first holder of the signatures a document shares most.
    families = (shared.where(F.col("doc") != F.col("first")).groupBy("doc", "first").count()
                .groupBy("doc").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b"))
                .select(F.col("doc").alias("a"), "b", F.lit(1 - percent / 100).alias("limit"))).checkpoint()
    stars = _compared(families, sets_of, sketches, percent).where("similar")
    links = stars.select(F.col("a").alias("u"), F.col("b").alias("v"))
    apart = _apart(shared, stars, connected_components(links))
    links = links.union(_across_groups(apart, families, sets_of, sketches, percent))
    components = connected_components(links)

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.diff(bounds) for _, _, bounds in shingle_sets(column, size)]
                                       or [np.empty(0, int)]).astype(np.int64))

    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc"),
                       count(F.coalesce("text", F.lit(""))).alias("shingles"))
    return unpacked(rows.join(components, F.col("doc") == F.col("node"), "left"), docs.columns, {
        "n_shingles": F.col("shingles"), "component_id": F.coalesce("component", "doc")})
