"""Mends the turn structure of conversations by the cheapest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept, given another
role, deleted or inserted, and of all cheapest ways to get there the one whose
list of edits comes first in the alphabet is taken.

Both wishes make one number: its high digits carry the cost, and below them
every edit has a fixed octal digit, with zeros where no edit follows.  The
smallest number over all paths through the turns then decides everything.
Conversations are cut into blocks of turns that are solved apart and joined,
so a very long one is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.session import scratch_path

BLANKS = " \t\n\v\f\r"

#: What may follow after each state: nothing yet, system, user, assistant.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("", "a")

#: Octal digits of the edits, in the order of their names.
DELETE, INSERT_USER, INSERT_ASSISTANT, KEEP, USER, ASSISTANT = range(1, 7)
EDITS = ["Delete", "Insert", "Insert", "Keep", "Rerole", "Rerole"]

#: Digits of a turn: two inserts before it and its own edit, left-aligned; then two inserts at the end.
DIGITS = 5


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # for a truncated turn that stays

    def edits(self, kind: str, fault: str) -> list[tuple[str | None, int, int]]:
        """(role that comes out, digit, cost) of each edit of a turn."""
        choices = [(None, DELETE, self.delete)]
        if fault not in "bd":
            extra = self.truncated * (fault == "t")
            choices += [(kind, KEEP, extra), ("u", USER, self.rerole + extra), ("a", ASSISTANT, self.rerole + extra)]
        return choices

    def inserts(self) -> list[tuple[str, int, int]]:
        return [("u", INSERT_USER, self.insert), ("a", INSERT_ASSISTANT, self.insert)]


Weights = dict[tuple[str, str], int]


def _least(paths: Iterable[tuple[tuple[str, str], int]]) -> Weights:
    best: Weights = {}
    for ends, weight in paths:
        if ends not in best or weight < best[ends]:
            best[ends] = weight
    return best


def _edited(paths: Weights, edits, width: int, digit: int) -> Weights:
    """Paths one edit longer, whose octal digit is number ``digit`` from the right."""
    return _least(((start, state if role is None else NEXT[state][role]), weight + (cost << width) + (code << 3 * digit))
                  for (start, state), weight in paths.items() for role, code, cost in edits
                  if role is None or role in NEXT[state])


def block_weights(turns: str, costs: Costs) -> Weights:
    """Least weight from each state before a block to each state after it.

    ``turns`` has two letters for each turn, the first of its role and its fault.
    """
    rows = len(turns) // 2
    width = 3 * DIGITS * rows
    paths = {(state, state): 0 for state in NEXT}
    for row in range(rows):
        top = DIGITS * (rows - row) - 1
        edits = costs.edits(*turns[2 * row:2 * row + 2])
        once = _edited(paths, costs.inserts(), width, top)
        twice = _edited(once, costs.inserts(), width, top - 1)
        paths = _least(path for before, digit in ((paths, top), (once, top - 1), (twice, top - 2))
                       for path in _edited(before, edits, width, digit).items())
    return paths


def join_blocks(left: tuple[int, Weights], right: tuple[int, Weights]) -> tuple[int, Weights]:
    """Weights of two neighbouring blocks as one; each comes with the bits of its digits."""
    (a, first), (b, second) = left, right
    return a + b, _least(((start, end), (x << b) + (y >> b << a + b) + (y & (1 << b) - 1))
                         for ((start, middle), x), ((other, end), y) in product(first.items(), second.items()) if middle == other)


def cheapest_edits(blocks: list[tuple[int, Weights]], costs: Costs) -> str:
    """Octal digits of all turns of a conversation, given its blocks in order."""
    while len(blocks) > 1:
        blocks = [join_blocks(*blocks[k:k + 2]) if k + 1 < len(blocks) else blocks[k] for k in range(0, len(blocks), 2)]
    width, paths = blocks[0]
    once = _edited(paths, costs.inserts(), width, 1)
    twice = _edited(once, costs.inserts(), width, 0)
    best = min(w for found in (paths, once, twice) for (start, end), w in found.items() if start == "" and end in ENDS)
    return format(best & (1 << width) - 1, f"0{width // 3}o")


PAIRS = list(product(NEXT, NEXT))


def _solve_blocks(costs: Costs):
    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for turns in batch.column("turns").to_pylist():
                found = block_weights(turns, costs)
                weights.append([format(found[p], "x") if p in found else None for p in PAIRS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.list_(pa.string()))], [*batch.schema.names, "weights"])
    return solved


def _solve_conversations(costs: Costs):
    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, edits = [], []
            for blocks in batch.column(0).to_pylist():
                weights = [(3 * DIGITS * len(b["turns"]) // 2, {p: int(w, 16) for p, w in zip(PAIRS, b["weights"]) if w}) for b in blocks]
                digits, before = cheapest_edits(weights, costs), ""
                for block in blocks:
                    roles = before + block["turns"][::2]
                    pairs = ["  "] * (not before) + [roles[k:k + 2] for k in range(len(roles) - 1)]
                    size = DIGITS * len(pairs)
                    first.append(block["first"])
                    edits.append([digits[DIGITS * k:DIGITS * (k + 1)] + "01"[pair not in ("  ", "su", "ua", "au")] for k, pair in enumerate(pairs)])
                    digits, before = digits[size:], roles[-1]
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(edits, pa.list_(pa.string()))], ["first", "edits"])
    return solved


def repair_turns(turns: DataFrame, costs: Costs = Costs(), block: int = 1024) -> DataFrame:
    """Every edit that mends the conversations, in order of ``place`` and ``step``.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  A
    conversation's turns are taken by ``turn``, NULL first, then by role and
    text.  ``fault`` is the first that applies: ``blank`` (nothing but white
    space), ``duplicate`` (role and text seen before) or ``truncated`` (no
    closing mark); blank and duplicate turns are always deleted.  NULL texts and
    roles count as empty.  A NULL conv_id is a conversation of its own.

    Returns conv_id, place, step, turn, edit (Keep, Rerole, Delete or Insert),
    role and text after the edit, cost, fault and ``out_of_turn`` (the role may not
    follow that of the turn before).  The last two are NULL for inserted turns.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "turns")
    text = F.coalesce("text", F.lit(""))
    ordered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    (ordered.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 100))
     .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)

    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    digest = [F.xxhash64(F.lit(seed), "role", "text").alias(f"digest{seed}") for seed in (0, 1)]
    marked = stored.select("conv_id", "place", F.left("role", F.lit(1)).alias("kind"), end.alias("end"), *digest)
    firsts = marked.groupBy("conv_id", "digest0", "digest1").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("end") == "", "b").when(F.isnull("new"), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    code = F.concat(F.when(F.col("kind").isin("s", "u", "a"), F.col("kind")).otherwise("-"), fault)
    # Places of neighbours are consecutive numbers within a partition, so this cuts long conversations only.
    blocks = (marked.join(firsts, "place", "left").select("conv_id", "place", code.alias("code"))
              .groupBy("conv_id", F.floor(F.col("place") / block).alias("block"))
              .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("turns"))
              .select("conv_id", "first", F.array_join("turns.code", "").alias("turns")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    solved = blocks.mapInArrow(_solve_blocks(costs), f"conv_id {kind}, first long, turns string, weights array<string>")
    edits = (solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "turns", "weights"))).alias("blocks")).select("blocks")
             .mapInArrow(_solve_conversations(costs), "first long, edits array<string>")
             .select("first", F.posexplode("edits").alias("row", "digits"))
             .select((F.col("first") + F.col("row")).alias("place"), "digits"))

    steps = F.filter(F.split(F.left("digits", F.lit(DIGITS)), ""), lambda d: d.between("1", "6"))
    each = (stored.join(marked.join(firsts, "place", "left").select("place", fault.alias("code")), "place").join(edits, "place")
            .select("*", F.posexplode(steps).alias("step", "digit")).withColumn("digit", F.col("digit").cast("int")))
    inserted = F.col("digit").isin(INSERT_USER, INSERT_ASSISTANT)
    edit = F.element_at(F.array(*map(F.lit, EDITS)), F.col("digit"))
    stays = (F.col("code") == "t") & ~inserted & (F.col("digit") != DELETE)
    return each.select(
        "conv_id", "place", "step", F.when(~inserted, F.col("turn")).alias("turn"), edit.alias("edit"),
        F.when(F.col("digit").isin(INSERT_USER, USER), "user").when(F.col("digit").isin(INSERT_ASSISTANT, ASSISTANT), "assistant").otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        (F.when(inserted, costs.insert).when(F.col("digit") == DELETE, costs.delete).when(F.col("digit") == KEEP, 0).otherwise(costs.rerole)
         + F.when(stays, costs.truncated).otherwise(0)).cast("long").alias("cost"),
        F.when(~inserted, F.when(F.col("code") == "b", "blank").when(F.col("code") == "d", "duplicate").when(F.col("code") == "t", "truncated")).alias("fault"),
        F.when(~inserted, F.right("digits", F.lit(1)) == "1").alias("out_of_turn"))


def summarise(edits: DataFrame) -> DataFrame:
    """One row for each conversation: faults, total cost, edits and the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the turns out of turn.  ``audit`` lists the initials of the
    edits.  ``repaired`` has a line ``role:text`` for each turn that stays; it and
    ``audit`` are single values, so they must fit into a task.
    """
    def listed(value, keep=F.lit(True)):
        return F.transform(F.array_sort(F.collect_list(F.when(keep, F.struct("place", "step", value.alias("value"))))), lambda e: e["value"])

    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    turns = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    return edits.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if("out_of_turn").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(listed(F.left("edit", F.lit(1))), "").alias("audit"),
        F.array_join(listed(F.concat_ws(":", "role", "text"), F.col("edit") != "Delete"), "\n").alias("repaired"))
