"""Find and redact personal data with rules and boosted trees, all in Spark expressions.

Rules find addresses and numbers whose format proves what they are. Broader
patterns then propose spans that look similar; boosted trees judge those by
their digit groups and surroundings, and a calibrated threshold picks the ones
to add. The trees learn from spans that the rules prove or refute. Formats that
the rules do not know teach them nothing, however common they are. The trees
never see what the rules check (the ``@`` or ``+`` sign, the checksum), so they
carry over to data written in another way.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leftmost matches of each kind. Possessive loops and the look-behinds save retries
# inside one run of characters, which cannot match either.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(RULES)

# Proposals: spelled-out or spaced addresses, and digit groups with separators.
# A full stop right after a word and before a blank ends a sentence, not a part of an address.
CANDIDATES = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]{1,63}+"
    r"(?:(?:\.| \. ?| ?(?:\[dot\]|\(dot\)) ?)[A-Za-z0-9-]{1,63}+)++"
    r"|[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,30}+")

DATE = (r"^(?:(?:19|20)[0-9]{2}([.-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([.-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})"
        r"(?![0-9])")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    """Whether a match of the kind's pattern passes the check of its numbers."""
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & \
            F.forall(F.split(text, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    if kind == "card":
        digits = _digits(text)
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(text)).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as ``text, start, end, before, after``.

    Positions are code points, end exclusive; ``before`` and ``after`` are the
    characters next to the match (empty at the ends of the text).
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern)
    item = "struct<text: string, start: int, end: int, before: string, after: string>"

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.array_append(done["items"], F.struct(
            pair["match"].alias("text"), start.alias("start"), end.alias("end"),
            F.right(pair["piece"], F.lit(1)).alias("before"),
            F.left(pair["next"], F.lit(1)).alias("after"))).alias("items"))

    pairs = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(found)).alias("piece"), found.alias("match"),
                         F.slice(pieces, F.lit(2), F.size(found)).alias("next"))
    nothing = F.array().cast(f"array<{item}>")
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("items")), place,
                         lambda done: done["items"])
    return F.when(F.rlike(text, F.lit(pattern)), placed).otherwise(nothing)


def rule_spans(text: Column) -> Column:
    """Spans that the rules prove, as ``start, kind_order, end, kind``, in that order."""
    def spans(order: int, kind: str) -> Column:
        valid = F.filter(matches(text, RULES[kind]), lambda m: _valid(kind, m["text"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("kind_order"), m["end"].alias("end"),
            F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*[spans(i, kind) for i, kind in enumerate(KINDS)]))


def _neighbour(char: Column) -> Column:
    """0: blank or end of text; 1: letter or digit; 2: a quote or bracket; 3: other marks."""
    return (F.when(F.rlike(char, F.lit(r"^\s?$")), 0).when(F.rlike(char, F.lit(r"[\p{L}\p{N}_]")), 1)
            .when(F.rlike(char, F.lit("[\"'`=<>]")), 2).otherwise(3))


def _has_letters(text: Column) -> Column:
    return F.rlike(text, F.lit("[A-Za-z]"))


def _of_number(text: Column, count: Column, most: int) -> Column:
    """``count`` up to ``most``; 0 for an address, whose digits and dots do not tell what it is."""
    return F.when(_has_letters(text), 0).otherwise(F.least(count, F.lit(most)))


# Each feature is a small whole number, so all candidates fit in a bounded table of counts.
FEATURES = {
    "digits": lambda m: _of_number(m["text"], F.length(_digits(m["text"])), 20),
    "groups": lambda m: _of_number(m["text"], F.regexp_count(m["text"], F.lit("[0-9]+")), 6),
    "dots": lambda m: _of_number(m["text"], F.regexp_count(m["text"], F.lit(r"\.")), 4),
    "letters": lambda m: _has_letters(m["text"]).cast("int"),
    "before": lambda m: _neighbour(m["before"]),
    "after": lambda m: _neighbour(m["after"]),
}


def _is_proven(text: Column) -> Column:
    """Whether a candidate as a whole is what one of the rules proves."""
    return reduce(Column.__or__, [
        F.rlike(text, F.lit(f"^(?:{RULES[kind]})$")) & _valid(kind, text) for kind in KINDS])


def _candidates(text: Column) -> Column:
    """Proposed spans, without dates and digits inside a longer word, which are numbers of other kinds."""
    return F.filter(matches(text, CANDIDATES), lambda m: ~(
        F.rlike(m["text"], F.lit(DATE)) | F.rlike(m["text"], F.lit("^[0-9]+$"))
        & F.rlike(F.concat(m["before"], m["after"]), F.lit("[A-Za-z]"))))


def _is_refuted(text: Column) -> Column:
    """Whether a candidate that no rule proves fails the number checks of every kind.

    That is so for a digit count that neither phones nor unproven cards can have,
    a failed checksum and an address part out of range. Without a ``+``, 10 to 15
    digits may still be a phone number.
    """
    return ~_has_letters(text) & (
        ~F.length(_digits(text)).between(10, 15)
        | F.rlike(text, F.lit(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"))
        | F.rlike(text, F.lit(r"^(?!00)[0-9](?:[\x20-]?[0-9]){13,}$")))


def _candidate_type(match: Column) -> Column:
    text, digits = match["text"], F.length(_digits(match["text"]))
    return (F.when(_has_letters(text), 0)
            .when(F.rlike(text, F.lit(r"^[0-9]+(\.[0-9]+){3}$")), 1)
            .when(digits >= 16, 2).otherwise(3))


def _leaf(rows: list, scores: dict, members: list) -> float:
    gradient = sum(rows[i][1] - rows[i][2] * scores[i] for i in members)
    curvature = sum(rows[i][2] * scores[i] * (1 - scores[i]) for i in members)
    return gradient / (curvature + 1.0)


def _gain(rows: list, chances: dict, members: list) -> float:
    gradient = sum(rows[i][1] - rows[i][2] * chances[i] for i in members)
    curvature = sum(rows[i][2] * chances[i] * (1 - chances[i]) for i in members)
    return gradient ** 2 / (curvature + 1.0)


def _grow(rows: list, chances: dict, members: list, depth: int):
    """A tree as nested ``(feature, limit, low side, high side)``, or a leaf's number."""
    best = None
    if depth:
        for feature in FEATURES:
            for limit in sorted({rows[i][0][feature] for i in members})[:-1]:
                low = [i for i in members if rows[i][0][feature] <= limit]
                high = [i for i in members if rows[i][0][feature] > limit]
                gain = _gain(rows, chances, low) + _gain(rows, chances, high)
                if best is None or gain > best[0]:
                    best = (gain, feature, limit, low, high)
    if best is None or best[0] <= _gain(rows, chances, members) + 1e-6:
        return 0.5 * _leaf(rows, chances, members)
    _, feature, limit, low, high = best
    return feature, limit, _grow(rows, chances, low, depth - 1), _grow(rows, chances, high, depth - 1)


def _value(tree, features: dict) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def _expression(tree, match: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    feature, limit, low, high = tree
    return F.when(match[feature] <= limit, _expression(low, match)).otherwise(_expression(high, match))


def fit_candidate_trees(docs: DataFrame, trees: int = 12, depth: int = 3,
                        precision: float = 0.98) -> tuple[list, float]:
    """Boosted trees for candidate spans and the score from which to accept them.

    The candidates that the rules prove or refute are counted by their features,
    with that verdict as label; only that table, bounded by the feature values,
    reaches the driver. Half the documents fit the trees. On the other half the
    threshold is the lowest score above which at least ``precision`` of these
    candidates are proven; it is infinite if there is none.
    """
    found = docs.select(F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"),
                        F.explode(_candidates(F.col("text"))).alias("m"))
    verdict = F.when(_is_proven(F.col("m.text")), 1).when(_is_refuted(F.col("m.text")), 0)
    counts = (found.select("half", verdict.alias("proven"),
                           *[make(F.col("m")).alias(name) for name, make in FEATURES.items()])
              .where(F.col("proven").isNotNull())
              .groupBy("half", *FEATURES).agg(F.sum("proven").alias("proven"), F.count("*").alias("n"))
              .collect())
    halves = [[(row.asDict(), row["proven"], row["n"]) for row in counts if row["half"] == half]
              for half in (0, 1)]
    rows, model, raw = halves[0], [], {i: 0.0 for i in range(len(halves[0]))}
    for _ in range(trees if rows else 0):
        chances = {i: 1 / (1 + math.exp(-score)) for i, score in raw.items()}
        tree = _grow(rows, chances, list(raw), depth)
        model.append(tree)
        raw = {i: score + _value(tree, rows[i][0]) for i, score in raw.items()}
    threshold, proven, total = math.inf, 0, 0
    scored = sorted(((sum(_value(t, f) for t in model), p, n) for f, p, n in halves[1]),
                    key=lambda x: x[0], reverse=True)
    for place, (score, p, n) in enumerate(scored):
        proven, total = proven + p, total + n
        last = place + 1 == len(scored) or scored[place + 1][0] < score
        if last and score > 0 and proven >= precision * (total + 1):
            threshold = score
    return model, threshold


def find_private_data(docs: DataFrame, model: tuple[list, float] = None) -> DataFrame:
    """Add ``rule_spans`` and ``spans`` (with the trees' additions) for each text.

    Spans are ``start, kind_order, end, kind`` in code points, end exclusive,
    sorted. An added span never overlaps a rule's span, nor is it a number that
    fails the rules' checks. Kinds are email, ip, card
    and phone. A NULL text is empty and has no spans. Without ``model`` the trees
    are fitted on ``docs`` itself.
    """
    trees, threshold = fit_candidate_trees(docs) if model is None else model
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("rule_spans", rule_spans(text))
    if not trees or math.isinf(threshold):
        return rows.withColumn("spans", F.col("rule_spans"))

    def judged(match: Column) -> Column:
        return F.struct(match["start"].alias("start"), match["end"].alias("end"),
                        _candidate_type(match).alias("kind_order"), _is_refuted(match["text"]).alias("refuted"),
                        *[make(match).alias(name) for name, make in FEATURES.items()])

    def added(match: Column) -> Column:
        score = reduce(Column.__add__, [_expression(tree, match) for tree in trees])
        free = ~F.exists("rule_spans", lambda s: (s["start"] < match["end"]) & (match["start"] < s["end"]))
        return ~match["refuted"] & (score >= threshold - 1e-9) & free

    extra = F.transform(
        F.filter(F.transform(_candidates(text), judged), added),
        lambda m: F.struct(m["start"].alias("start"), m["kind_order"].alias("kind_order"), m["end"].alias("end"),
                           F.element_at(F.array(*map(F.lit, KINDS)), m["kind_order"] + 1).alias("kind")))
    return rows.withColumn("spans", F.array_sort(F.concat("rule_spans", extra)))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlaps are merged."""
    step = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(
                done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"]),
                F.lit("<"), s["kind"], F.lit(">"))).alias("text")))
    return F.concat(step["text"], F.substr(text, step["at"] + 1))
