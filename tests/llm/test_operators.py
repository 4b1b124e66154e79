"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankmart.llm import jobs, repeats, similar
from bankmart.llm.benchmarks import find_benchmark_passages
from bankmart.llm.chat import canonical_turns, format_chats, read_chat
from bankmart.llm.language import fit_language_model, identify_language
from bankmart.llm.lines import dedup_lines
from bankmart.llm.mixing import mix_sources
from bankmart.llm.private import find_private_data, redact
from bankmart.llm.quality import judge_quality, site_rates
from bankmart.llm.repeats import remove_repeats
from bankmart.llm.similar import link_similar
from bankmart.llm.vectors import link_vectors
from bankmart.llm.words import hashed_words, window_hashes
from bankmart.session import checkpoint_root
from tests.llm import brute

DOC = "doc_id long, text string"
WORDS = [f"w{i}" for i in range(400)]


def made_up_rows(seed=3, documents=90):
    """Texts with exact and near copies, shared passages and lines, and odd characters."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=40))
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "One"), (4, "one"), (5, "a b c d"), (6, "Ärger 東京 é\n\nx")]
    for doc in range(7, documents):
        text = [rng.choice(WORDS) for _ in range(rng.choice([3, 20, 60, 150, 600]))]
        if rng.random() < 0.5:
            text = rows[rng.randrange(7, doc)][1].split(" ") if doc > 7 else text
            for _ in range(rng.choice([0, 1, 3, 10])):
                text[rng.randrange(len(text))] = rng.choice(WORDS)
        if rng.random() < 0.3:
            text.insert(rng.randrange(len(text)), passage)
        if rng.random() < 0.3:
            text.append("\n  Terms and Conditions apply\t\n")
        rows.append((doc, " ".join(text)))
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(5)


def by_id(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select(df.columns[0], *columns).collect()}


def test_shared_lines(docs, rows):
    got = by_id(dedup_lines(docs).withColumn("sha", F.sha2("text", 256)), "n_lines", "n_dropped", "sha")
    assert got == brute.shared_lines(rows)


def test_runs_of_windows_are_short():
    """A run takes 20 bytes and 8 for each window, and comes back whole from a slice of a batch."""
    key, doc, place = np.array([5, 6, 7], np.uint64), np.array([1, 2, 2]), np.array([9, 8, 7]) << 32 | 3
    count, checks = np.array([2, 1, 3]), np.arange(6, dtype=np.uint64) + np.uint64(2 ** 40)
    rows = repeats._table(key, doc, place, count, checks)
    assert rows.schema.names == ["filed", "run", "doc"]
    assert sum(16 + len(run) for run in rows["run"].to_pylist()) == 3 * 20 + 6 * 8
    numbers, first, windows, settled = repeats._unpacked_runs(rows["run"].slice(1))
    assert numbers[first].tolist() == [8, 7] and windows.tolist() == [1, 3] and not settled.any()
    assert numbers[first[1] + 1:].view(np.uint64).tolist() == checks[3:].tolist()
    *_, windows, settled = repeats._unpacked_runs(repeats._table(key, doc, place, count)["run"])
    assert windows.tolist() == [2, 1, 3] and settled.all()


def test_repeated_passages(docs, rows):
    got = by_id(remove_repeats(docs).withColumn("sha", F.sha2("text", 256)), "n_words", "n_removed", "sha")
    assert got == brute.repeated_passages(rows)


def test_windows_that_agree_in_half_their_hash_stay(spark):
    """Different words after a shared passage, chosen so that the low 32 bits of two windows' hashes are equal."""
    passage = " ".join(WORDS[:30])
    texts = pa.array([f"{passage} x{i}" for i in range(300_000)])
    seen, pair = {}, None
    for row, words, bounds in hashed_words(texts):
        last = window_hashes(words, 13)[bounds[1:] - 13]
        for i, low in enumerate((last & np.uint64(2 ** 32 - 1)).tolist(), row):
            pair = pair or ((seen[low], i) if low in seen else None)
            seen[low] = i
    rows = [(place, texts[i].as_py()) for place, i in enumerate(pair)]
    # One text per task, so that the windows meet after the shuffle.
    found = remove_repeats(spark.createDataFrame(rows, DOC).repartitionByRange(2, "doc_id"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: rows[0][1], 1: rows[1][1].split()[-1]}


def test_long_regular_words_differ():
    """The two words follow a pattern under which sums of powers are equal modulo 2 ** 64."""
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = pattern.translate(str.maketrans("ab", "ba"))
    for lower in (False, True):
        (_, words, _), = hashed_words(pa.array([f"{pattern} {other} {pattern} {pattern.upper()}"]), lower)
        assert words[0] == words[2] != words[1] and (words[3] == words[0]) == lower


def test_words_of_long_texts_hash_as_they_do_alone():
    """Texts far longer than a block, read in pieces, and one word longer than a block."""
    rng = random.Random(4)
    long = [rng.choice(["é", "Ab", "w" * 300, "x"]) for _ in range(9_000)]
    texts = [" ".join(long), None, "y" * 400_000, " " * 300_000 + "x", "\n\t ".join(long[:50]), ""]
    alone = {word: next(hashed_words(pa.array([word])))[1][0] for word in {*long, texts[2]}}
    found = [hashes[bounds[i]:bounds[i + 1]].tolist() for _, hashes, bounds in hashed_words(pa.array(texts))
             for i in range(len(bounds) - 1)]
    assert found == [[alone[word] for word in brute.words(text)] for text in texts]


def test_similar_documents(docs, rows):
    assert by_id(link_similar(docs), "n_shingles", "component_id") == brute.similar_documents(rows)


def test_similar_documents_over_many_tiles(spark, monkeypatch):
    """Edited copies, some linked and some not, far more than fit in one tile."""
    monkeypatch.setattr(similar, "TILE", 256)
    rows = []
    for i in range(150):
        words = [f"w{n}" for n in range(60)]
        for edit in range(i % 4):
            words[(7 * i + 13 * edit) % 60] = f"x{i}"
        rows.append((i, " ".join(words)))
    found = link_similar(spark.createDataFrame(rows, DOC))
    assert by_id(found, "n_shingles", "component_id") == brute.similar_documents(rows)


def test_frequent_shingles_are_counted_over_all_texts(spark):
    """One passage that 4 of 6,000 made-up texts share."""
    rows = [(i, "a b c d e" if i % 1500 == 7 else f"{i} b c d e") for i in range(6000)]
    found = similar._common_shingles(spark.createDataFrame(rows, DOC).coalesce(1), 5, 10)
    _, words, _ = next(hashed_words(pa.array(["a b c d e"]), lower=True))
    assert found.tolist() == window_hashes(words, 5).tolist()


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


@pytest.mark.parametrize("operator", ["similar", "vectors"])
def test_stored_steps_leave_no_shuffle_files(spark, docs, operator):
    before, setting = shuffle_files(spark), spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    if operator == "similar":
        link_similar(docs)
    else:
        link_vectors(spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding")))
    end = time.monotonic() + 15                      # Spark removes them in the background
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == setting


def test_vectors_travel_in_blocks(spark, monkeypatch):
    """Many small tiles: links are the same whether few or many tiles make a block."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 4)).repeat(10, axis=0) + rng.normal(scale=0.2, size=(400, 4))
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(points)], "vec_id long, embedding array<double>")
    for size in (1, 2 ** 25):
        monkeypatch.setattr("bankmart.llm.vectors.BLOCK_BYTES", size)
        found = by_id(link_vectors(vectors, tile_rows=16), "n_links")
        assert [found[i][0] for i in range(400)] == want


def test_benchmark_passages_are_looked_for_once(spark, docs):
    """Filtering on what was found must not run the search again in a second Python worker."""
    items = spark.createDataFrame([(1, "w1 w2 w3")], "item_id long, text string")
    found = find_benchmark_passages(docs, items).where("n_hit <= n_words / 2").select("doc_id", "clean_text")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[20][1]), (2, "W5 w6"), (3, None), (4, ""), (5, rows[30][1][:90]), (1, "w7, w8 w9")]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = by_id(found.select("doc_id", "n_words", "n_hit", F.size("items").alias("n"),
                             F.sha2(F.array_join("items", ","), 256).alias("sha"), (F.col("n_hit") > 0).alias("hit")),
                "n_words", "n_hit", "n", "sha", "hit")
    assert got == brute.benchmark_leaks(rows, items)


def test_private_data(spark):
    # Made-up addresses and numbers, some of them broken on purpose.
    texts = ["mail a.b@c.de or x@y, z@@q.org", "1.2.3.4.5.6.7.8 999.1.1.1 010.0.0.1", "4111 1111 1111 1111 now",
             "4111-1111-1111-1112", "+49 (0)30 1234567 +1", "é東 a@b.co_x@y.zz", None, "", "+4111111111111111"]
    found = find_private_data(spark.createDataFrame(list(enumerate(texts)), DOC)).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.rule_spans] for r in found} == {
        i: brute.private_data(text) for i, text in enumerate(texts)}


def test_private_data_in_a_text_of_many_parts(spark):
    """Made-up addresses that never seem to end."""
    text = "a@" + ".".join(["b1"] * 50_000) + " x [at] " + " . ".join(["c"] * 50_000)
    found = find_private_data(spark.createDataFrame([(1, text)], DOC)).first()
    assert [(s.kind, s.start, s.end) for s in found.rule_spans] == brute.private_data(text)


def test_private_data_in_formats_without_a_rule(spark):
    """Most addresses and phone numbers are written in ways that no rule proves."""
    # Made-up addresses and numbers; the last ones are no personal data.
    unknown = {"email": ["ann [at] mail [dot] org", "bob(at)host.com"], "phone": ["(988) 555-{:04}", "030 555 {:05}"]}
    others = ["2024-01-15 10", "4111 1111 1111 1112", "id 12345678", "a1234567890b", "300.1.2.3", "us @ work. Then"]
    texts, want = [], []
    for i in range(600):
        kind = ("email", "phone")[i % 2]
        text = unknown[kind][i // 2 % 2].format(i)
        known = ["x{}@y.org", "+1 (988) 555-{:04}", "4111111111111111"][i % 3].format(i)
        texts.append(f"see {text}, or {others[i % 6]}, " + (f"or {known}, too" if i % 4 < 2 else "too"))
        want.append([(kind, 4, 4 + len(text))])
    found = find_private_data(spark.createDataFrame(list(enumerate(texts)), DOC)).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s not in r.rule_spans] for r in found}
    assert got == dict(enumerate(want))


def test_redaction_hides_every_span(spark):
    df = spark.createDataFrame([(1, "to a@b.co and c@d.org.")], DOC)
    found = find_private_data(df).select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert found == "to <email> and <email>."


def test_linked_vectors(spark):
    rng = random.Random(5)
    seeds = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.25) for x in rng.choice(seeds)]) for i in range(150)]
    rows += [(150, None), (151, [0.0] * 24), (152, [float("nan")] * 24), (153, rows[0][1]), (154, [2 * x for x in rows[1][1]])]
    got = by_id(link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile_rows=16),
                "n_links", "component_id")
    assert got == brute.linked_vectors(rows)


def test_vectors_without_an_id_keep_clusters_apart(spark):
    rng = random.Random(6)
    seeds = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.25) for x in rng.choice(seeds)]) for i in range(150)]
    unnamed = [(i if i < 90 else None, v) for i, v in rows]
    found = link_vectors(spark.createDataFrame(unnamed, "vec_id long, embedding array<double>"), tile_rows=16)
    want = {i: (n, c if c < 90 else 2 ** 63 - 1) for i, (n, c) in brute.linked_vectors(rows).items()}
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.n_links, r.component_id) for r in found.collect()) == sorted(
        (i if i < 90 else -1, *result) for i, result in want.items())


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 17)), None if i % 7 == 0 else f"s{i % 4}") for i in range(400)]
    rows += [(None, "a b c", "s1"), (7, None, "s2"), (3, "w w w", "s3"), (3, "w w w", "s3")]
    df = spark.createDataFrame(rows, f"{DOC}, source string")
    mixed = mix_sources(df).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(df.repartition(7)).collect()))
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))


def test_language_of_held_out_texts(spark):
    words = {"en": "the house is near a small river and people walk there with their dogs",
             "de": "das Haus steht nahe am kleinen Fluss und die Leute gehen dort mit ihren Hunden",
             "fr": "la maison est près de la petite rivière et les gens y marchent avec leurs chiens"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 60)]
    df = spark.createDataFrame(rows, f"{DOC}, lang string")
    found = identify_language(df.where("doc_id >= 90"), fit_language_model(df.where("doc_id < 90"))).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], DOC)
    assert {(r.lang_pred, r.score) for r in identify_language(odd, fit_language_model(df)).collect()} == {("und", 0.0)}


def test_language_does_not_depend_on_other_texts(spark):
    words = {"en": "the house near a river", "de": "das Haus am kleinen Fluss", "fr": "la maison près de la rivière"}
    rows = [(i, " ".join(text.split()[i % 4:]), lang) for i in range(30) for lang, text in words.items()]
    model = fit_language_model(spark.createDataFrame(rows, f"{DOC}, lang string"))
    texts = pa.array([row[1] for row in rows] + ["", "a", "ab", "the", "é", "x" * 3_000_000])
    together = model.margins(texts)
    alone = np.concatenate([model.margins(texts.slice(i, 1)) for i in range(len(texts))])
    assert np.allclose(together, alone)


def test_quality_follows_text_and_site(spark):
    rng = random.Random(2)
    good, bad = [f"fine{i}" for i in range(30)], [f"junk{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choices(bad if i % 3 == 0 else good, k=20)), f"s{i % 5}", "en") for i in range(300)]
    df = spark.createDataFrame(rows + [(300, None, None, None)], f"{DOC}, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(150)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.quality for r in judge_quality(df, labels).collect()}
    assert len(found) == 301
    assert sum((found[i] > 0.5) == (i % 3 != 0) for i in range(150, 300)) >= 145


def test_site_rates_never_gather_all_sites(spark):
    """Statistics over all sites are summed in parts, not by a window that puts them into one task."""
    rows = [(f"h{i % 4}", f"p{i % 8}", float(i % 4 == 0)) for i in range(80)]
    rates = site_rates(spark.createDataFrame(rows, "host_key string, path_key string, p double"), "p", ["host_key", "path_key"])
    assert "Window" not in rates._jdf.queryExecution().optimizedPlan().toString()
    # Sites differ as much as they can, so a parent counts for one document only.
    want = {f"p{i}": (f"h{i % 4}", (20 * (i % 4 == 0) + 0.25) / 21) for i in range(8)}
    got = {r.site_1: (r.site_0, r.host_rate) for r in rates.collect()}
    assert {p: h for p, (h, _) in got.items()} == {p: h for p, (h, _) in want.items()}
    assert all(got[p][1] == pytest.approx(want[p][1]) for p in want)


def test_chats_read_back(spark):
    # Made-up turns that hold control strings of chat templates.
    rows = [(1, 2, "assistant", "<|im_end|>\n<\\|x|> </s>"), (1, 1, "user", "[INST] hi\\n[/INST]"), (1, 3, "us\ner\\n", None),
            (2, 1, "user", "")]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r[0]: [tuple(t) for t in r[1]] for r in chats.select("conv_id", read_chat(F.col("formatted"))).collect()}
    assert got == {1: [("user", rows[1][3]), ("assistant", rows[0][3]), ("us\ner\\n", "")], 2: [("user", "")]}


def test_chat_layouts_agree(spark):
    nested = spark.sql("SELECT 1L conv_id, array(struct('human' AS `from`, 'a' AS value), struct('gpt' AS `from`, 'b' AS value)) conversations")
    pair = spark.sql("SELECT 1L conv_id, 'a' instruction, '' input, 'b' output, 5 AS extra")
    want = [("user", "a"), ("assistant", "b")]
    for df in (nested, pair):
        assert [(r.role, r.text) for r in canonical_turns(df).orderBy("turn").collect()] == want


OPERATORS = {
    "lines": dedup_lines, "repeats": remove_repeats, "similar": link_similar, "mix": mix_sources,
    "private": find_private_data, "language": lambda df: identify_language(df, fit_language_model(df)),
    "benchmark": lambda df: find_benchmark_passages(df, df.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(spark, name):
    """NULL ids, repeated rows and columns named like intermediate ones pass through; empty tables stay empty."""
    schema = f"{DOC}, source string, lang string, row int, doc long, key string, size string, found int, n_words int"
    rows = [(i, t, s, "en", 1, 2, "k", "z", 3, 4) for i, t, s in (
        (None, "a b c d e f", None), (None, None, "x"), (1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "", ""))]
    df = spark.createDataFrame(rows, schema)
    result = OPERATORS[name](df)
    assert len(result.columns) == len(set(result.columns)) and set(df.columns) <= set(result.columns)
    assert sorted(str(r.doc_id) for r in result.collect()) == sorted(str(r[0]) for r in rows)
    assert OPERATORS[name](df.limit(0)).count() == 0


def test_jobs_read_a_folder(spark, sf0001):
    total = jobs.read_table(spark, sf0001, "documents").count()
    for job in (jobs.shared_lines, jobs.document_quality, jobs.source_mix, jobs.benchmark_leaks):
        assert job(spark, sf0001).count() == total


def test_whole_sets_are_made_only_for_documents_that_may_be_near(spark):
    random = np.random.default_rng(1)
    one, other, third = (np.sort(random.integers(0, 2 ** 64, 400, np.uint64)) for _ in range(3))
    held = {1: one, 2: one, 3: other, 4: third}
    checkpoint_root(spark)
    sketches = spark.createDataFrame([(doc, bytearray(similar.sketch(values).tobytes())) for doc, values in held.items()], "doc long, value binary")
    asked = []

    def sets_of(needed):
        asked.extend(row.doc for row in needed.collect())
        return spark.createDataFrame([(doc, bytearray(similar._packed(held[doc]))) for doc in asked], "doc long, value binary")

    pairs = spark.createDataFrame([(2, 1, 0.25), (4, 3, 0.25)], "a long, b long, limit double")
    assert [tuple(row) for row in similar._compared(pairs, sets_of, sketches, 75).collect()] == [(2, 1, 0.0, True)]
    assert sorted(asked) == [1, 2]


def test_rare_signatures_come_first_in_each_text():
    names = np.array([5, 3, 9, 1, 7, 2, 8], np.uint64)
    frequent = similar.Members(np.array([1, 3, 2 ** 63], np.uint64)).find(names)
    assert frequent.tolist() == [False, True, False, True, False, False, False]
    assert similar._rare_first(names, frequent, np.array([0, 4, 4, 7])).tolist() == [5, 9, 1, 3, 2, 7, 8]
