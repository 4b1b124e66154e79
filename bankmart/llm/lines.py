"""Drop lines that many documents share, such as menus and licence notes."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.words import BLANKS, document_key, unpacked


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks and with A-Z folded; None if it is short."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _texts(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def dedup_lines(docs: DataFrame, max_documents: int = 1, min_chars: int = 10) -> DataFrame:
    """Remove lines found in more than ``max_documents`` documents, but for their first one.

    Texts are split at ``\\n``. Lines are compared without outer blanks and with
    A-Z in lower case; lines then shorter than ``min_chars`` code points always
    stay. A line over the limit stays only in the document with the smallest
    id, with all its repeats there. Returns the input columns with ``text``
    rebuilt from the lines that stay, plus ``n_lines`` (before) and ``n_dropped``.

    A NULL or empty text is one empty line. Rows that repeat a ``doc_id`` count
    as one document, and each gets its own text back. No rows are lost.

    Lines are counted by digest with partial aggregation, so a line that a third
    of all documents hold is summed before it is shuffled, and only digests of
    dropped lines travel back to the documents.
    """
    @F.arrow_udf("array<binary>")
    def line_keys(texts: pa.Array) -> pa.Array:
        return pa.array([list({k for line in text.split(b"\n") if (k := _key(line, min_chars))})
                         for text in _texts(texts)], pa.list_(pa.binary()))

    @F.arrow_udf("struct<text string, n_lines long, n_dropped long>")
    def rebuild(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, keys in zip(_texts(texts), dropped.to_pylist()):
            lines = text.split(b"\n")
            kept = lines
            if keys:
                keys = set(keys)
                kept = [line for line in lines if _key(line, min_chars) not in keys]
            rows.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines),
                         "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()),
                                         ("n_dropped", pa.int64())]))

    lines = docs.select(document_key().alias("doc"), F.explode(line_keys("text")).alias("key"))
    shared = (lines.groupBy("key")
              .agg(F.count_distinct("doc").alias("documents"), F.min("doc").alias("first"))
              .where(F.col("documents") > max_documents))
    # The second key makes Spark shuffle both sides anew, so it can split a line that very many documents hold.
    again = F.xxhash64("key").alias("hash")
    dropped = (lines.select("*", again).join(shared.select("*", again), ["key", "hash"]).where(F.col("doc") != F.col("first"))
               .groupBy("doc").agg(F.collect_set("key").alias("dropped")))
    rows = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    built = (rows.join(dropped, "doc", "left")
             .select("row", rebuild("row.text", "dropped").alias("built")))
    return unpacked(built, docs.columns, {
        name: F.col("built")[name] for name in ("text", "n_lines", "n_dropped")})
