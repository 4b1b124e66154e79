"""Judge document quality from the text and from the site it comes from."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.words import hashed_words, text_buffers
from bankmart.session import checkpoint_root

# Words of the classifier are runs of ASCII letters and non-ASCII characters.
_MARKS = bytes(b for b in range(128) if not (65 <= b <= 90 or 97 <= b <= 122))
_SYMBOL = np.array([b in b"#$%&*+<=>@\\^_`{|}~!" for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])


def _features(texts: pa.Array):
    """For each text its distinct hashed words and its style.

    Style: shares of symbols and capitals among all bytes, of repeats and of words
    right after themselves among all words, and a constant.
    """
    data, offsets = text_buffers(texts)
    for row, words, bounds in hashed_words(texts, lower=True, separators=_MARKS):
        for i in range(len(bounds) - 1):
            text = data[offsets[row + i]:offsets[row + i + 1]]
            in_order = words[bounds[i]:bounds[i + 1]]
            own = np.unique(in_order).view(np.int64)
            size, count = max(len(text), 1), max(bounds[i + 1] - bounds[i], 1)
            yield own, (_SYMBOL[text].sum() / size, _UPPER[text].sum() / size, 1 - len(own) / count,
                       (in_order[1:] == in_order[:-1]).sum() / count, 1.0)


STYLES = 5


def _spread(style: np.ndarray) -> np.ndarray:
    """Shares on a scale where small ones still differ."""
    return np.sqrt(np.clip(style, 0, 1)) * 3


@dataclass
class TextClassifier:
    """Logistic weights, one column per target, of known words (sorted hashes) and of style."""

    words: np.ndarray
    word_weights: np.ndarray
    style_weights: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros((len(texts), self.style_weights.shape[1]))
        for i, (words, style) in enumerate(_features(texts)):
            place = np.searchsorted(self.words, words)
            place = place[self.words[np.minimum(place, len(self.words) - 1)] == words] if len(self.words) else []
            scores[i] = _spread(np.array(style)) @ self.style_weights + self.word_weights[place].sum(axis=0)
        return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit_text_classifier(labelled: DataFrame, targets: list[str], max_rows: int = 10_000,
                        min_texts: int = 5, rounds: int = 250) -> TextClassifier:
    """Learn from at most about ``max_rows`` labelled texts, drawn by a hash of the text.

    Only words that at least ``min_texts`` of them hold (and one in a thousand)
    count, so rare words cannot memorise labels. Without labels all weights are
    0 and every text scores one half.
    """
    @F.arrow_udf("struct<words: array<long>, style: array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([{"words": words, "style": style} for words, style in _features(texts)],
                        pa.struct([("words", pa.list_(pa.int64())), ("style", pa.list_(pa.float64()))]))

    share = min(1.0, max_rows / max(labelled.count(), 1))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = drawn.select(features("text").alias("f"), *targets).select("f.*", *targets).toArrow()
    model = TextClassifier(np.empty(0, np.int64), np.zeros((0, len(targets))), np.zeros((STYLES, len(targets))))
    if not len(rows):
        return model
    words = rows["words"].combine_chunks()
    sizes = np.diff(words.offsets.to_numpy())
    model.words, ids, texts = np.unique(words.values.to_numpy(), return_inverse=True, return_counts=True)
    common = texts >= max(min_texts, len(sizes) / 1000)
    owner, ids = np.repeat(np.arange(len(sizes)), sizes)[common[ids]], (np.cumsum(common) - 1)[ids[common[ids]]]
    model.words = model.words[common]
    size, style = len(model.words), _spread(np.array(rows["style"].to_pylist()))
    weights = np.zeros((size + STYLES, len(targets)))
    for t, target in enumerate(targets):
        truth = rows[target].to_numpy().astype(float)
        # Words count by how differently the two sides use them, so telling words are learned first.
        uses = [np.bincount(ids, side[owner], size) for side in (truth, 1 - truth)]
        scale = np.abs(np.log((uses[0] + 1) / (truth.sum() + 2)) - np.log((uses[1] + 1) / (len(truth) - truth.sum() + 2)))
        scale = np.concatenate([scale ** 2, np.full(STYLES, 20.0)])
        weight, speed = np.zeros(size + STYLES), np.full(size + STYLES, 1e-6)
        for _ in range(rounds):
            used = weight * scale
            score = np.bincount(owner, used[ids], len(sizes)) + style @ used[size:]
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth
            slope = np.concatenate([np.bincount(ids, error[owner], size), error @ style]) * scale / len(sizes)
            slope[:size] += 3e-4 * weight[:size]
            speed += slope ** 2
            weight -= 0.1 * slope / np.sqrt(speed)
        weights[:, t] = weight * scale
    model.word_weights, model.style_weights = weights[:size], weights[size:]
    return model


def _logit(chance: Column) -> Column:
    chance = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(chance / (1 - chance))


def _with_strength(sites: DataFrame, total: str, parent: str) -> DataFrame:
    """Add how many documents a parent's rate counts for, from how much the sites' rates vary."""
    rate, chance = F.col(total) / F.col("n"), F.col(parent)
    overall = sites.agg(
        (F.sum(F.col("n") * (rate - chance) ** 2) / F.sum("n")).alias("spread"),
        F.avg(chance * (1 - chance)).alias("variance"), (F.count("*") / F.sum("n")).alias("share"))
    between = F.greatest(F.col("spread") - F.col("variance") * F.col("share"), F.lit(1e-4))
    strength = F.least(F.greatest(F.col("variance") / between - 1, F.lit(1.0)), F.lit(1e4))
    return sites.crossJoin(F.broadcast(overall.select(strength.alias("strength"))))


def site_rates(scored: DataFrame, target: str, levels: list[str]) -> DataFrame:
    """Rate of ``target`` for each site, shrunk level by level towards its parent.

    ``levels`` go from host to path. A site's rate is its documents' mean, mixed
    with its parent's rate as if that were a number of further documents, which
    is estimated from the variation between sites. Sparse sites so stay near
    their parent, and hosts near the rate of all documents.
    """
    paths = scored.groupBy(*levels).agg(F.sum(target).alias("total_path"), F.count("*").alias("n_path"))
    sites = paths.groupBy(levels[0]).agg(F.sum("total_path").alias("total"), F.sum("n_path").alias("n"))
    base = sites.agg((F.sum("total") / F.sum("n")).alias("base"))
    sites = _with_strength(sites.crossJoin(F.broadcast(base)), "total", "base")
    hosts = sites.select(F.col(levels[0]).alias("host"), "base", (
        (F.col("total") + F.col("strength") * F.col("base")) / (F.col("n") + F.col("strength"))).alias("host_rate"))
    paths = (paths.join(hosts, F.col(levels[0]).eqNullSafe(F.col("host")))
             .withColumnsRenamed({"total_path": "total", "n_path": "n"}))
    return _with_strength(paths, "total", "host_rate").select(
        *[F.col(level).alias(f"site_{i}") for i, level in enumerate(levels)],
        "total", "n", "strength", "host_rate", "base")


def judge_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                  targets: tuple = ("quality", "toxic"), max_rows: int = 10_000) -> DataFrame:
    """Chance of each target for each document, from its text and its site.

    ``labels`` holds ``doc_id`` and one 0/1 column per target. A text classifier
    gives each document its own evidence. The documents' mean chances per host
    and path, without the document's own and shrunk by ``site_rates``, shift that
    evidence by how far the site departs from the whole corpus. Returns
    ``doc_id`` and the targets, one row per input row.

    NULL and empty texts are judged by style and site alone. NULL hosts and paths
    are sites of their own. Labels that are NULL or of unknown documents are left
    out; repeated labels of a document all count.
    """
    checkpoint_root(docs.sparkSession)
    targets = list(targets)
    known = labels.select(F.col("doc_id").alias("labelled"), *targets).dropna()
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = fit_text_classifier(text.join(known, F.col("doc_id") == F.col("labelled")), targets, max_rows)

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.chances(texts)), pa.list_(pa.float64()))

    scored = docs.select("doc_id", F.col(host).alias("host_key"), F.col(path).alias("path_key"),
                         chances(F.coalesce("text", F.lit(""))).alias("p"))
    scored = scored.select("doc_id", "host_key", "path_key",
                           *[F.col("p")[i].alias(f"own_{t}") for i, t in enumerate(targets)]).checkpoint()
    result = scored
    for target in targets:
        rates = site_rates(scored, f"own_{target}", ["host_key", "path_key"])
        own = F.col(f"own_{target}")
        rate = ((F.col("total") - own + F.col("strength") * F.col("host_rate"))
                / (F.col("n") - 1 + F.col("strength")))
        chance = 1 / (1 + F.exp(-(_logit(own) + _logit(rate) - _logit(F.col("base")))))
        result = (result.join(rates, F.col("host_key").eqNullSafe(F.col("site_0"))
                              & F.col("path_key").eqNullSafe(F.col("site_1")))
                  .withColumn(target, chance)
                  .drop("site_0", "site_1", "total", "n", "strength", "host_rate", "base"))
    return result.select("doc_id", *targets)
