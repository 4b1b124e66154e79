"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or it alternates between user and
assistant, ends with the assistant and may open with one system turn. The
cheapest edits are found by iterative-deepening A*: a depth-first search in the
ASCII order of the edits runs under a growing cost bound, and a table keeps what
failed states are now known to cost at least. The first path that ends in a
well-formed conversation is the answer.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Costs of the edits; Keep is free. A truncated turn that stays costs TRUNCATED more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# Faults of a turn, as letters: its text is blank, the turn occurred before, its text breaks off.
BLANK, DUPLICATE, CUT, SOUND = "b", "d", "t", "-"

ROLES = {"u": "user", "a": "assistant"}

# Turns to insert after the last one, by its role ("" if there is none).
ENDINGS = {"": "", "a": "", "u": "a", "s": "ua"}

# Turns searched at once. Later ones are solved first, so long conversations take time in
# proportion to their turns.
BLOCK = 32

# White space that does not count as text.
_BLANKS = " \t\n\x0b\x0c\r"


class Search:
    """The cheapest edits of one conversation, given each turn's role initial and fault.

    A state is a place among the turns and the role of the last turn that was kept or made.
    ``least`` maps a state to a lower bound of what the rest costs.
    """

    def __init__(self, turns: list[tuple[str, str]]):
        self.turns = turns
        # Whatever the roles, blank and repeated turns go and truncated ones cost something.
        self.must = [0]  # by place
        for _, fault in reversed(turns):
            self.must.append(self.must[-1] + {SOUND: 0, CUT: TRUNCATED}.get(fault, DELETE))
        self.must.reverse()
        self.least = {(len(turns), last): INSERT * len(missing) for last, missing in ENDINGS.items()}

    def bound(self, state: tuple[int, str]) -> int:
        return self.least.get(state, self.must[state[0]])

    def moves(self, state: tuple[int, str]) -> Iterator[tuple[str, int, tuple[int, str]]]:
        """Edit, cost and next state, in the ASCII order of the edits."""
        place, last = state
        initial, fault = self.turns[place]
        wanted = "a" if last == "u" else "u"
        yield "D", DELETE, (place + 1, last)
        yield "I", INSERT, (place, wanted)
        if fault in (SOUND, CUT):
            more = TRUNCATED if fault == CUT else 0
            if initial == wanted or (initial == "s" and last == ""):
                yield "K", more, (place + 1, initial)
            yield "R", REROLE + more, (place + 1, wanted)

    def descend(self, state: tuple[int, str], budget: int, stop: int) -> list | None:
        """The first edits, in ASCII order, that lead to ``stop`` and leave enough for the rest."""
        if state[0] == stop:
            return []
        least = None
        for edit, cost, after in self.moves(state):
            if cost + self.bound(after) <= budget:
                path = self.descend(after, budget - cost, stop)
                if path is not None:
                    path.append((edit, after))
                    return path
            known = cost + self.bound(after)
            least = known if least is None else min(least, known)
        self.least[state] = least
        return None

    def deepen(self, state: tuple[int, str], stop: int) -> list:
        """``descend`` under growing bounds until it succeeds; the bound is then the exact cost."""
        while (path := self.descend(state, self.bound(state), stop)) is None:
            pass
        self.least[state] = self.bound(state)
        return path[::-1]

    def run(self) -> tuple[int, list[tuple[str, str]]]:
        """Total cost, and each edit with the role of the turn it leaves."""
        count, faults = len(self.turns), list(self.must)
        for start in reversed(range(0, count, BLOCK)):
            stop = min(start + BLOCK, count)
            # The turns from ``stop`` on are solved; raise the bounds before them by what is known now.
            known = min(self.least[stop, last] for last in ENDINGS) - faults[stop]
            for place in range(start, stop):
                self.must[place] += known
            for last in ENDINGS if start else [""]:
                self.deepen((start, last), stop)
        state, edits = (0, ""), []
        while state[0] < count:
            path = self.deepen(state, min(state[0] - state[0] % BLOCK + BLOCK, count))
            edits += [(edit, last) for edit, (_, last) in path]
            state = path[-1][1]
        edits += [("I", last) for last in ENDINGS[state[1]]]
        return self.bound((0, "")), edits


@lru_cache(maxsize=10_000)
def plan_repair(turns: str) -> dict:
    """The cheapest repair of turns written as pairs of letters, role initial and fault.

    ``places`` and ``roles`` hold, for each turn of the result, the place of its
    text among the old turns (NULL for none) and its new role (NULL if it stays).
    """
    cost, edits = Search([(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]).run()
    places, roles, place = [], [], 0
    for edit, last in edits:
        if edit != "D":
            places.append(None if edit == "I" else place)
            roles.append(None if edit == "K" else ROLES[last])
        place += edit != "I"
    return {"cost": cost, "edits": "".join(edit for edit, _ in edits), "places": places, "roles": roles}


_PLAN = pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("places", pa.list_(pa.int32())),
                   ("roles", pa.list_(pa.string()))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. Turns are taken
    by number (NULL first), equal numbers by role and text. Returns

    * ``gaps``: numbers missing between the lowest and the highest turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault. A blank one holds only
      white space, a duplicate one repeats role and text of an earlier turn, and a truncated one
      does not end with ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours whose roles cannot follow each other;
    * ``cost`` and ``edits``: one letter per edit, in order: Keep, Rerole, Delete or Insert. Blank
      and duplicate turns are always deleted. Of several cheapest repairs, the first in ASCII order;
    * ``turns``: the repaired turns as an array of ``role, text``; inserted ones have empty text.

    NULL roles and texts count as empty, and rows without ``conv_id`` form one conversation. A
    conversation without rows gives no row. A conversation is gathered in one row, as its result
    is one; only two letters per turn go to Python.
    """
    @F.arrow_udf("struct<cost long, edits string, places array<int>, roles array<string>>")
    def plans(turns: pa.Array) -> pa.Array:
        return pa.array([plan_repair(t) for t in turns.to_pylist()], _PLAN)

    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # One shuffle serves both windows and the grouping.
    rows = rows.repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    body = F.rtrim(F.col("text"), F.lit(_BLANKS))
    fault = (F.when(body == "", BLANK).when(F.col("again"), DUPLICATE)
             .when(F.right(body, F.lit(1)).isin(*".!?"), SOUND).otherwise(CUT))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    rows = rows.withColumn("again", again).withColumn("fault", fault).withColumn("initial", initial)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "again")
    pair = F.concat(F.lag("initial").over(order), F.col("initial"))
    rows = rows.withColumns({"n": F.row_number().over(order), "illegal": ~pair.isin("su", "ua", "au")})

    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == letter).alias(name) for name, letter in (
            ("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT))],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("n", "role", "text", F.concat("initial", "fault").alias("letters"))))
        .alias("old"))
    found = found.withColumn("plan", plans(F.array_join("old.letters", "")))

    def repaired(place, role):
        # get() gives NULL for a NULL place, that of an inserted turn.
        old = F.get("old", place)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.edits",
                        F.zip_with("plan.places", "plan.roles", repaired).alias("turns"))
