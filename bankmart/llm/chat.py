"""Turn conversations of several layouts into one chat text with a loss mask."""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"

# Control strings of common chat templates: <|...|>, <s>, </s>, [INST], [/INST]. One more
# backslash after the first character hides them; taking one away restores the text.
_HIDE = (r"([<\[])(\\*)(\||/?s>|/?INST\])", r"$1\\$2$3")
_SHOW = (r"([<\[])\\(\\*)(\||/?s>|/?INST\])", r"$1$2$3")


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all nested fields in lower case; ``[]`` marks the elements of an array."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        return [path for field in schema for path in
                field_paths(field.dataType, f"{prefix}.{field.name.lower()}")]
    return [prefix.lstrip(".")]


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _pair(prompt: str, answer: str, context: str = None) -> dict:
    return {"id": "conv_id", "turns": [("user", prompt, context), ("assistant", answer, None)]}


# How each known layout maps to turns. "rows": one row per turn; "list": an array of turns;
# "turns": fixed columns (role, text column, column appended to the text).
LAYOUTS = {fingerprint(paths): mapping for paths, mapping in [
    (["conv_id", "turn", "role", "text"],
     {"id": "conv_id", "rows": ("turn", "role", "text")}),
    (["conv_id", "messages[].role", "messages[].content"],
     {"id": "conv_id", "list": ("messages", "role", "content")}),
    (["conv_id", "conversations[].from", "conversations[].value"],
     {"id": "conv_id", "list": ("conversations", "from", "value")}),
    (["conv_id", "prompt", "response"], _pair("prompt", "response")),
    (["conv_id", "prompt", "completion"], _pair("prompt", "completion")),
    (["conv_id", "instruction", "output"], _pair("instruction", "output")),
    (["conv_id", "instruction", "input", "output"], _pair("instruction", "output", "input")),
]}

# Names that other layouts use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def layout_of(df: DataFrame) -> dict:
    """The mapping whose fields are exactly those of ``df``, else the largest one within them."""
    paths = field_paths(df.schema)
    if fingerprint(paths) in LAYOUTS:
        return LAYOUTS[fingerprint(paths)]
    # Extra columns: hash the paths without those of each other top-level column.
    tops = sorted({path.split(".")[0].split("[")[0] for path in paths})
    known = [{"conv_id", *columns} for columns in (
        ("turn", "role", "text"), ("messages",), ("conversations",),
        ("instruction", "input", "output"), ("instruction", "output"),
        ("prompt", "response"), ("prompt", "completion"))]
    for columns in known:
        if columns <= set(tops):
            own = [p for p in paths if p.split(".")[0].split("[")[0] in columns]
            if fingerprint(own) in LAYOUTS:
                return LAYOUTS[fingerprint(own)]
    raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")


def canonical_turns(df: DataFrame) -> DataFrame:
    """One row per turn (``conv_id, turn, role, text``) from any known layout.

    The layout is found by a hash of the nested field paths. NULL roles and
    texts become empty text; other columns are dropped.
    """
    layout = layout_of(df)
    conv = F.col(layout["id"]).alias("conv_id")
    if "rows" in layout:
        turn, role, text = layout["rows"]
        rows = df.select(conv, F.col(turn).alias("turn"), F.col(role).alias("role"),
                         F.col(text).alias("text"))
    elif "list" in layout:
        turns, role, text = layout["list"]
        rows = (df.select(conv, F.posexplode(turns).alias("turn", "item"))
                .select("conv_id", "turn", F.col("item")[role].alias("role"),
                        F.col("item")[text].alias("text")))
    else:
        turns = [F.struct(F.lit(role).alias("role"),
                          F.concat_ws("\n", text, F.when(F.col(more) != "", F.col(more))
                                      if more else F.lit(None)).alias("text"))
                 for role, text, more in layout["turns"]]
        rows = (df.select(conv, F.posexplode(F.array(*turns)).alias("turn", "item"))
                .select("conv_id", "turn", "item.role", "item.text"))
    role = F.coalesce("role", F.lit(""))
    for name, canonical in ROLE_NAMES.items():
        role = F.when(role == name, F.lit(canonical)).otherwise(role)
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))


def _hide(text: Column) -> Column:
    return F.regexp_replace(text, *_HIDE)


def _show(text: Column) -> Column:
    return F.regexp_replace(text, *_SHOW)


def format_chats(df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One chat text per conversation: ``conv_id, formatted, loss_spans``.

    Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings
    inside roles and texts are hidden by a backslash, which ``read_chat`` takes
    away again. ``loss_spans`` holds the ``[start, end)`` code points of the texts
    of ``trained_role``, those a model learns from.

    Turns are ordered by number, then role and text, so repeated or NULL numbers
    (first) have a defined place. Rows without ``conv_id`` form one conversation.
    """
    line_end = F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), _hide(line_end), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = (canonical_turns(df)
             .withColumns({"head": head, "body": _hide(F.col("text"))})
             .withColumn("size", F.length("head") + F.length("body") + len(END)))
    turns = turns.select(
        "conv_id", F.row_number().over(order).alias("n"), "role", "head", "body",
        (F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head")).alias("start"))
    return (turns.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                "n", F.concat("head", "body", F.lit(END)).alias("piece"),
                (F.col("role") == trained_role).alias("trained"), "start",
                (F.col("start") + F.length("body")).alias("end")))).alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["trained"]),
                                lambda t: F.struct(t["start"], t["end"])).alias("loss_spans")))


def read_chat(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a chat text that ``format_chats`` wrote."""
    def turn(piece: Column) -> Column:
        piece = F.substr(piece, F.lit(len(START) + 1))
        role = _show(F.substring_index(piece, "\n", 1))
        role = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"),
                                r"\\\\", r"\\")
        return F.struct(role.alias("role"),
                        _show(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, with control strings restored."""
    return F.array_join(F.transform(spans, lambda s: _show(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
