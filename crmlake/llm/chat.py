"""Chat records of many layouts, as turns and as one formatted text.

Datasets write the same thing in different shapes: a prompt with a response,
an instruction with input and output, a list of messages under several names,
or one row per turn. A record's shape is the set of its nested field paths that
hold something. The hash of that set selects a declarative mapping, which turns
the record into canonical turns. The formatted text can be read back exactly.
Everything here is a built-in column expression.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"

#: Layouts: fields that are there, fields that may be there, and the turns they make.
#: A turn is (role, fields whose texts are joined by a blank line); a list is (field, its role field, its text field).
LAYOUTS: list[tuple[tuple[str, ...], tuple[str, ...], list[tuple[str, tuple[str, ...]]] | tuple[str, str, str]]] = [
    (("prompt", "response"), ("system",), [("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))]),
    (("prompt", "completion"), ("system",), [("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))]),
    (("question", "answer"), ("system",), [("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",))]),
    (("instruction", "output"), ("input", "system"), [("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))]),
    (("messages.role", "messages.content"), (), ("messages", "role", "content")),
    (("messages.role", "messages.text"), (), ("messages", "role", "text")),
    (("conversations.from", "conversations.value"), (), ("conversations", "from", "value")),
]

#: Names of roles that mean one of the canonical ones.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Start of a control string: a bracket before what makes it one. Backslashes between the two escape it.
ESCAPE = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>|<SYS>>|</SYS>>)"
UNESCAPE = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>|<SYS>>|</SYS>>)"
END = "<|end|>"


def _paths(schema: T.StructType) -> dict[str, Column]:
    """Field paths of a record, down to the fields of lists of structs, and whether each holds something."""
    found: dict[str, Column] = {}
    for field in schema:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            for inner in field.dataType.elementType:
                found[f"{field.name}.{inner.name}"] = F.coalesce(_any_has(column, inner.name), F.lit(False))
        elif isinstance(field.dataType, T.StringType):
            found[field.name] = column.isNotNull()
    return found


def _any_has(items: Column, field: str) -> Column:
    return F.exists(items, lambda item: item.getField(field).isNotNull())


def _known_shapes(paths: set[str]):
    """Every shape a layout allows, with the layout's mapping."""
    for needed, optional, mapping in LAYOUTS:
        if paths.issuperset(needed):
            there = [p for p in optional if p in paths]
            for n in range(len(there) + 1):
                for more in combinations(there, n):
                    yield sorted({*needed, *more}), mapping


def _turns(shape: list[str], mapping) -> Column:
    if isinstance(mapping, tuple):
        name, role, text = mapping
        return F.transform(F.col(name), lambda m: F.struct(m.getField(role).alias("role"), F.coalesce(m.getField(text), F.lit("")).alias("text")))
    turns = []
    for role, fields in mapping:
        if there := [F.when(F.col(f) != "", F.col(f)) for f in fields if f in shape]:
            turns.append(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *there).alias("text")))
    return F.array(*turns)


def fingerprint(paths: list[str]) -> Column:
    """Hash of a shape: its field paths, sorted."""
    return F.xxhash64(F.array(*map(F.lit, sorted(paths))))


def canonical_turns(records: DataFrame, turns_col: str = "turns") -> DataFrame:
    """Add ``shape`` (the fingerprint) and the turns of each record, whatever its layout.

    Fields of no layout are ignored. A record whose shape fits no layout gets
    NULL turns; its ``shape`` tells which mapping is missing.
    """
    used = {p for needed, optional, _ in LAYOUTS for p in (*needed, *optional)}
    paths = {p: there for p, there in _paths(records.schema).items() if p in used}
    present = F.array_compact(F.array(*(F.when(paths[p], F.lit(p)) for p in sorted(paths)))) if paths else F.array().cast("array<string>")
    turns = F.lit(None).cast(TURNS)
    for shape, mapping in _known_shapes(set(paths)):
        turns = F.when(F.col("shape") == fingerprint(shape), _turns(shape, mapping).cast(TURNS)).otherwise(turns)
    return records.withColumn("shape", F.xxhash64(present)).withColumn(turns_col, _canonical_roles(turns))


def _canonical_roles(turns: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(turns, lambda t: F.struct(F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"), t["text"].alias("text")))


def messages_of_rows(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One record per conversation, ``messages`` in order, from a table with a row per turn.

    Rows that share a turn number all stay, ordered by role and text. NULL text or role is empty.
    """
    message = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    return (
        rows.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(message)).alias("messages"))
        .withColumn("messages", F.transform("messages", lambda m: F.struct(m["role"], m["text"])))
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPE), F.lit(r"$1\\$2"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(UNESCAPE), F.lit("$1$2"))


def format_turns(turns: Column) -> Column:
    """One text of all turns: ``<|role|>``, the text, ``<|end|>``. Control strings in roles and texts are escaped."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), _role_mark(t["role"]), F.lit("|>"), _escape(t["text"]), F.lit(END))), "")


def _role_mark(role: Column) -> Column:
    """A role inside its mark, where a bar would end it."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _segments(formatted: Column) -> Column:
    """The escaped turns of a formatted text, each ``role|>text``."""
    parts = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substring(p, F.lit(3), F.length(p)))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were."""

    def turn(segment: Column) -> Column:
        role = F.substring_index(segment, "|>", 1)
        text = F.substring(segment, F.length(role) + F.lit(3), F.length(segment))
        role = F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), _unescape(text).alias("text"))

    return F.transform(_segments(formatted), turn)


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where a model learns: start (from 0) and length, in characters, of each text of ``role`` in a formatted text."""
    head = len(role) + 4

    def step(state: Column, segment: Column) -> Column:
        size = F.length(segment) + F.lit(2 + len(END))
        span = F.struct((state["at"] + F.lit(head)).alias("start"), (size - F.lit(head + len(END))).alias("length"))
        spans = F.when(F.startswith(segment, F.lit(f"{role}|>")), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + size).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(_segments(formatted), start, step, lambda state: state["spans"])


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substring(formatted, s["start"] + F.lit(1), s["length"]))), "")


def format_chats(records: DataFrame) -> DataFrame:
    """Records of any known layout with ``formatted`` and its ``loss_spans``; see ``canonical_turns`` for what has no layout."""
    return canonical_turns(records).withColumn("formatted", format_turns(F.col("turns"))).withColumn("loss_spans", loss_spans(F.col("formatted")))
