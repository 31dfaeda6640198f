"""Repair of damaged conversations at least cost, by dynamic programming on a grammar.

A repaired conversation may open with a system message; then user and assistant
take turns, and the assistant has the last word. Each message can be kept, get
another role or be deleted, and empty messages can be inserted. What an edit
costs depends only on a message's role and fault, so a conversation is a short
word over a few letters, and the same stretches come back in conversation after
conversation. Re-Pair gives the most frequent pairs of letters a name each, in
rounds that Spark counts over all words. Each name has one transfer matrix: the
least cost to get from each state of the pattern to each other one, and the
edits that do it, kept as a rope (two smaller ropes) and spelt out only where
needed. Matrices multiply by min and plus, so those of names, words and blocks
of a long conversation are computed once and put together.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.storage import keep, shuffle_partitions

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: States of the pattern: nothing yet, after the system message, after a user, after an assistant.
#: For each, the role that comes next unless a system message does, and the state behind it.
NEXT = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
STATES, ENDS = range(4), (0, 3)
FIRST_NAME = 0xE000  # names of pairs are private characters

BLOCK_BITS = 10  # a block holds 1,024 messages in a row

# A cell is (cost, rope); a rope is a text or a pair of ropes. A matrix holds a cell, or None, for each pair of states.


def spell(rope) -> str:
    parts, left = [], [rope]
    while left:
        rope = left.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            left += [rope[1], rope[0]]
    return "".join(parts)


def _better(a, b):
    """The cheaper cell; of two that cost the same, the one whose edits come first in ASCII order."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda cell: cell[0])
    return min(a, b, key=lambda cell: spell(cell[1]))


def _joined(a, b):
    return a and b and (a[0] + b[0], (a[1], b[1]))


def product(left, right):
    return [[reduce(_better, (_joined(left[i][k], right[k][j]) for k in STATES)) for j in STATES] for i in STATES]


def _inserts() -> list[list]:
    """Cheapest insertions between any two states."""
    cells: list[list] = [[None] * 4 for _ in STATES]
    for start in STATES:
        state, count = start, 0
        while cells[start][state] is None:
            cells[start][state] = (INSERT * count, "I" * count)
            state, count = NEXT[state][1], count + 1
    return cells


def _letter(letter: str) -> list[list]:
    """Matrix of one message: insertions before it, then what is done with it.

    Letters are initials of roles, in capitals for truncated messages; ``x`` must be deleted.
    """
    cells: list[list] = [[None] * 4 for _ in STATES]
    more, role = TRUNCATED * letter.isupper(), letter.lower()
    for state in STATES:
        following, after = NEXT[state]
        cells[state][state] = (DELETE, "D")
        if letter != "x":
            cells[state][after] = (more, "K") if role == following[0] else (REROLE + more, "R")
            if state == 0 and role == "s":
                cells[0][1] = (more, "K")
    return product(_inserts(), cells)


class Grammar:
    """Names of pairs, in the order in which they replace them, and the matrix of each letter and name."""

    def __init__(self):
        self.names: dict[str, str] = {}
        self.matrices = {letter: _letter(letter) for letter in "suaoSUAOx"}

    def add(self, pair: str) -> None:
        name = chr(FIRST_NAME + len(self.names))
        self.names[pair] = name
        self.matrices[name] = product(self.matrices[pair[0]], self.matrices[pair[1]])

    def shorten(self, word: str) -> str:
        for pair, name in self.names.items():
            word = word.replace(pair, name)
        return word

    def matrix(self, word: str) -> list[list]:
        return reduce(product, (self.matrices[letter] for letter in self.shorten(word)))


def _fit_grammar(words: DataFrame, rounds: int, names: int) -> Grammar:
    """Re-Pair over ``word`` and ``count``: each round names the most frequent pairs that are left."""
    grammar = Grammar()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for word, count in zip(*(c.to_pylist() for c in batch.columns)):
                short = grammar.shorten(word)
                for pair in map("".join, zip(short, short[1:])):
                    found[pair] += count
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pair", "count"])

    for _ in range(rounds):
        counted = words.mapInArrow(pairs, "pair string, count long").groupBy("pair").agg(F.sum("count").alias("count"))
        frequent = counted.where("count > 1").orderBy(F.desc("count"), "pair").limit(names).collect()
        if not frequent:
            break
        for row in frequent:
            grammar.add(row["pair"])
    return grammar


def _solver(grammar: Grammar):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The matrix of each word, with its edits spelt out."""
        for batch in batches:
            words = batch.column(0).to_pylist()
            cells = [[cell and {"cost": cell[0], "edits": spell(cell[1])} for row in grammar.matrix(word) for cell in row] for word in words]
            kind = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cells, kind)], ["word", "cells"])

    return solve


def _best_path(blocks: Iterable[list]) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a conversation, and for each of its blocks the state before it and its edits.

    Edits of different paths are never the beginning of one another, as each
    ends with a message. So the order of two paths is that of their first
    blocks that differ, and a rank per state stands for all edits so far.
    """
    ranked, trail = {0: (0, 0)}, []
    for cells in blocks:
        found = {}
        for state in STATES:
            ways = [(i, cells[4 * i + state]) for i in ranked if cells[4 * i + state]]
            if ways:
                found[state] = min((ranked[i][0] + cell["cost"], ranked[i][1], cell["edits"], i) for i, cell in ways)
        order = sorted(found, key=lambda state: found[state][1:3])
        ranked = {state: (found[state][0], order.index(state)) for state in found}
        trail.append(found)
    closing = _inserts()
    cost, _, state, end = min((c + closing[s][end][0], rank, s, end) for s, (c, rank) in ranked.items() for end in ENDS if closing[s][end])
    path, tail = [], closing[state][end][1]
    for found in reversed(trail):
        _, _, edits, before = found[state]
        path.append((before, edits + tail))
        state, tail = before, ""
    return cost, path[::-1]


def _misplaced(before: str, initials: str) -> int:
    """Neighbours, the last message before included, that don't follow one another in the pattern."""
    whole = before + initials
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(whole, whole[1:])))


BLOCK = pa.schema([("first", pa.int64()), ("state", pa.int32()), ("edits", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each block, from the blocks of each conversation in order. Cost and misplaced neighbours are told once."""
    rows = (row for batch in batches for row in batch.to_pylist())
    done: list[dict] = []
    for _, blocks in groupby(rows, key=lambda row: row["conv"]):
        firsts, last, illegal = [], "", 0

        def cells() -> Iterator[list]:
            nonlocal last, illegal
            for block in blocks:
                firsts.append(block["first"])
                illegal += _misplaced(last, block["initials"])
                last = block["initials"][-1]
                yield block["cells"]

        cost, path = _best_path(cells())
        for first, (state, edits) in zip(firsts, path):
            done.append({"first": first, "state": state, "edits": edits, "cost": cost, "illegal": illegal})
            cost = illegal = 0
        if len(done) >= 1000:
            yield pa.RecordBatch.from_pylist(done, BLOCK)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, BLOCK)


def _messages_made(word: str, state: int, edits: str) -> list[list[dict]]:
    """For each message of a block those that take its place: their role (None: its own), and whether they have its text."""
    made: list[list[dict]] = [[]]
    for edit in edits:
        opens = edit == "K" and state == 0 and word[len(made) - 1].lower() == "s"
        if edit != "D":
            made[-1].append({"role": None if edit == "K" else NEXT[state][0], "own": edit != "I"})
            state = 1 if opens else NEXT[state][1]
        if edit != "I":
            made.append([])
    last = made.pop()  # insertions behind the last message
    made[-1] += last
    return made


MADE = pa.schema([("row", pa.int64()), ("made", pa.list_(pa.struct([("role", pa.string()), ("own", pa.bool_())])))])


def _edit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            made = _messages_made(block["word"], block["state"], block["edits"])
            yield pa.RecordBatch.from_arrays([pa.array(range(block["first"], block["first"] + len(made)), pa.int64()), pa.array(made, MADE.field("made").type)], schema=MADE)


def _in_order(rows: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """The messages with a number each that grows within a conversation and has no gap within a block."""
    conv, turn, role, text = columns
    named = rows.select(
        F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    # Messages are dealt and sorted by short keys, so that no long text is sampled for the ranges.
    order = [F.col("conv"), F.col("turn"), F.col("role"), F.substring("text", 1, 256), F.xxhash64("text")]
    dealt = named.repartitionByRange(shuffle_partitions(rows), *order).sortWithinPartitions(*order)
    return keep(dealt.withColumn("row", F.monotonically_increasing_id()))


def _with_faults(messages: DataFrame) -> DataFrame:
    """``fault`` of each message (empty: none), its initial, and the letter that stands for both."""
    sign = r"[^\x20\x09-\x0D]"
    light = messages.select(
        "conv", "turn", "row", "role", F.unhex(F.sha2("text", 256)).alias("digest"),
        (~F.col("text").rlike(sign)).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    first = light.groupBy("conv", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated").otherwise("")
    return (
        light.join(first, "row", "left")
        .select("conv", "turn", "row", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"))
        .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    )


def repair_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    rounds: int = 6, names: int = 16,
) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the messages of the repaired conversations.

    Messages are taken by turn, NULL first; those of one turn by role, then by
    text (its first 256 characters, then a hash). A NULL role or text is empty.
    A message's fault is the first that applies: blank (nothing but white
    space), duplicate (role and text came before in the conversation) or
    truncated (its last sign is none of ``.!?``). Roles count by their initial.

    Keeping a message costs nothing, another role 2, deleting it 3, an empty
    message inserted 2, and a truncated one that stays 1 more. Blank and
    duplicate messages have to go. Of several repairs of least cost that is
    taken whose edits, by initials, come first in ASCII order.

    The report has ``conv_id``, ``gaps`` (turn numbers that are missing between
    the first and the last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours in the wrong order), ``cost`` and ``audit``, the
    initials of the edits. The messages have ``conv_id``, ``place`` (they are
    in order by it), ``role`` and ``text``. Rows without a conversation id are
    one conversation. An empty table gives two empty ones; other columns are
    left out. The grammar takes up to ``names`` new pairs in each round.
    """
    messages = _in_order(rows, (conv_col, turn_col, role_col, text_col))
    faults = keep(_with_faults(messages))
    ordered = F.array_sort(F.collect_list(F.struct("row", "letter", "initial")))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    blocks = faults.groupBy("conv", F.shiftright("row", BLOCK_BITS).alias("block")).agg(F.min("row").alias("first"), ordered.alias("all"), *counts)
    blocks = keep(blocks.select("conv", "first", F.array_join("all.letter", "").alias("word"), F.array_join("all.initial", "").alias("initials"), *(c for c in ("blank", "duplicate", "truncated"))))

    words = keep(blocks.groupBy("word").count())
    cells = keep(words.select("word").mapInArrow(_solver(_fit_grammar(words, rounds, names)), "word string, cells array<struct<cost:long,edits:string>>"))
    placed = blocks.select("conv", "first", "word", "initials").join(cells, "word")
    # One task reads the blocks of a conversation in turn; it holds the edits of four paths, not the messages.
    chosen = placed.repartition(shuffle_partitions(rows), "conv").sortWithinPartitions("conv", "first").select("conv", "first", "initials", "cells")
    chosen = keep(chosen.mapInArrow(_choose_edits, "first long, state int, edits string, cost long, illegal long"))
    edited = keep(blocks.join(chosen, "first"))

    turns = faults.select("conv", "turn").distinct().groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "edits"))), lambda b: b["edits"]), "")
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    report = edited.groupBy("conv").agg(*sums, audit.alias("audit")).alias("r").join(turns.alias("t"), F.col("r.conv").eqNullSafe(F.col("t.conv")))
    report = report.select(F.col("r.conv").alias("conv_id"), F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    made = edited.select("word", "first", "state", "edits").mapInArrow(_edit_messages, "row long, made array<struct<role:string,own:boolean>>")
    repaired = messages.join(made, "row").select("conv", "row", "role", "text", F.posexplode("made").alias("part", "new"))
    return report, repaired.select(
        F.col("conv").alias("conv_id"),
        F.struct("row", "part").alias("place"),
        F.coalesce("new.role", "role").alias("role"),
        F.when(F.col("new.own"), F.col("text")).otherwise("").alias("text"),
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation from its lines in order. The id is an array of one value, as it came."""
    rows = ((conv, batch.column(0).slice(k, 1), line) for batch in batches for k, (conv, line) in enumerate(zip(*(c.to_pylist() for c in batch.columns))))
    keys, digests = [], []

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), pa.array(digests)], ["conv_id", "sha256"])

    for _, lines in groupby(rows, key=lambda row: row[0]):
        digest, key = hashlib.sha256(), None
        for _, conv, line in lines:
            digest.update(line.encode() if key is None else b"\n" + line.encode())
            key = conv
        keys.append(key)
        digests.append(digest.hexdigest())
        if len(keys) == 1000:
            yield told()
            keys, digests = [], []
    if keys:
        yield told()


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's messages as ``role:text``, one per line, in order of ``place``.

    A hash has to read its text from beginning to end, so one task does so for
    each conversation; it holds one batch at a time.
    """
    lines = messages.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    dealt = lines.repartition(shuffle_partitions(messages), "conv_id").sortWithinPartitions("conv_id", "place")
    kind = messages.schema["conv_id"].dataType.simpleString()
    return dealt.select("conv_id", "line").mapInArrow(_hash_lines, f"conv_id {kind}, sha256 string")
