"""Language identification with error-correcting output codes over byte n-grams."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.words import blocks, text_buffers, unpacked

UNKNOWN = "und"
FEATURES = 1 << 14

# Stands for the last two bytes of a text, where no run of three starts. It says nothing about the language.
_END = FEATURES

# ASCII characters that are not letters all count as a blank.
_BYTES = np.array([b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def _grams(texts: pa.Array):
    """Blocks ``(row, features, bounds)`` of hashed three-byte runs of lower-case texts."""
    data, offsets = text_buffers(pc.utf8_lower(texts.fill_null("")))
    for row, end in blocks(offsets):
        part = _BYTES[data[offsets[row]:offsets[end]]]
        grams = np.zeros(len(part), np.uint32)
        if len(part) > 2:
            code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
            grams[:-2] = (code * np.uint32(2654435761)) >> np.uint32(18)
        bounds = offsets[row:end + 1] - offsets[row]
        for back in (1, 2):
            grams[np.maximum(bounds[1:][bounds[1:] >= back] - back, 0)] = _END
        yield row, grams, bounds


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts ``lang, gram, n`` of the n-grams of each batch's texts, by language."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        place, codes, counts = langs.indices.to_numpy(), [], []
        for row, grams, bounds in _grams(batch["text"]):
            owner = np.repeat(place[row:row + len(bounds) - 1].astype(np.int64), np.diff(bounds))
            code, n = np.unique(owner * (FEATURES + 1) + grams, return_counts=True)
            codes.append(code)
            counts.append(n)
        if codes:
            code, same = np.unique(np.concatenate(codes), return_inverse=True)
            n = np.bincount(same, np.concatenate(counts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(code // (FEATURES + 1))),
                 pa.array((code % (FEATURES + 1)).astype(np.int32)), pa.array(n)], ["lang", "gram", "n"])


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A matrix of -1 and 1: one row per class, one column per binary question.

    Up to six classes get every way to split them in two. More classes get random
    columns, the best of 50 draws by the smallest distance between two rows.
    """
    if classes <= 6:
        columns = [bits for bits in itertools.product((1, -1), repeat=classes)
                   if bits[0] == 1 and -1 in bits]
        return np.array(columns or [(1,)] * min(classes, 1), float).reshape(-1, classes).T
    rng = np.random.default_rng(seed)
    width = 10 * int(np.ceil(np.log2(classes)))

    def distance(code):
        same = code @ code.T
        np.fill_diagonal(same, -width)
        return -same.max()

    return max((rng.choice((-1.0, 1.0), (classes, width)) for _ in range(50)), key=distance)


@dataclass
class LanguageModel:
    """Languages, their codewords, and for each code bit the n-gram weights and reliability."""

    languages: list
    code: np.ndarray            # languages x bits
    weights: np.ndarray         # features x bits
    reliability: np.ndarray     # languages x bits

    def margins(self, texts: pa.Array) -> np.ndarray:
        """For each text and bit, the evidence for 1 over -1, scaled by the root of its length."""
        result = np.zeros((len(texts), self.code.shape[1]))
        for row, grams, bounds in _grams(texts):
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                sums = np.add.reduceat(self.weights[grams], bounds[filled], axis=0)
                result[row + filled] = sums / np.sqrt(np.diff(bounds)[filled])[:, None]
        return result

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest codeword by reliability-weighted loss, its score, and the lead over the next."""
        losses = np.zeros((len(margins), len(self.languages)))
        for i, (word, trust) in enumerate(zip(self.code, self.reliability)):
            losses[:, i] = np.logaddexp(0, -margins * word) @ (trust / trust.sum())
        likely = np.exp(4 * (losses.min(axis=1, keepdims=True) - losses))
        likely /= likely.sum(axis=1, keepdims=True)
        ranked = np.sort(likely, axis=1)
        second = ranked[:, -2] if likely.shape[1] > 1 else 0
        return losses.argmin(axis=1), ranked[:, -1], ranked[:, -1] - second


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Learn from all rows of ``labelled`` (``text``, ``lang``); None without any.

    One pass counts n-grams per language and turns them into log-odds for each
    code bit. A second pass measures how often each bit is right for each
    language, which weighs the bits when decoding. Only those sums reach the
    driver: languages x ``FEATURES`` counts and languages x bits shares.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = (labelled.select(F.col("lang").cast("string"), "text").mapInArrow(_counted, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    if not languages:
        return None
    table = np.full((len(languages), FEATURES + 1), 0.5)
    place = {language: i for i, language in enumerate(languages)}
    table[[place[x] for x in counts["lang"].to_pylist()], counts["gram"].to_numpy()] += counts["n"].to_numpy()
    table[:, _END] = 0
    table /= table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    sides = [((code == side).T @ table) / np.maximum((code == side).sum(axis=0), 1)[:, None] for side in (1, -1)]
    weights = np.log(np.maximum(sides[0], 1e-9)) - np.log(np.maximum(sides[1], 1e-9))
    model = LanguageModel(languages, code, weights.T.astype(np.float32), np.ones(code.shape))

    @F.arrow_udf("array<double>")
    def margins(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.margins(texts)), pa.list_(pa.float64()))

    shares = (labelled.select("lang", margins("text").alias("m")).groupBy("lang")
              .agg(*[F.avg((F.col("m")[b] > 0).cast("int")).alias(f"b{b}") for b in range(code.shape[1])]))
    for row in shares.collect():
        positive = np.array(row[1:])
        i = place[row["lang"]]
        model.reliability[i] = np.maximum(np.where(code[i] > 0, positive, 1 - positive), 0.01)
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None, min_lead: float = 0.1) -> DataFrame:
    """Predict the language of each text: adds ``lang_pred``, ``score`` and ``ambiguous``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is
    NULL or has no letter (or nothing was learned). ``score`` is the share of the
    nearest codeword among all languages; ``ambiguous`` marks texts whose nearest
    codeword leads the next by less than ``min_lead``. Whole texts are read.
    """
    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        letters = np.array(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))
        names, scores, leads = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
        if model is not None:
            best, scores, leads = model.decode(model.margins(texts))
            names = np.array(model.languages, object)[best]
        return pa.StructArray.from_arrays(
            [pa.array(np.where(letters, names, UNKNOWN), pa.string()),
             pa.array(np.where(letters, scores, 0.0)), pa.array(~letters | (leads < min_lead))],
            ["lang", "score", "ambiguous"])

    rows = docs.select(F.struct("*").alias("row"), predict("text").alias("found"))
    return unpacked(rows, docs.columns, {"lang_pred": F.col("found.lang"), "score": F.col("found.score"),
                                         "ambiguous": F.col("found.ambiguous")})
