"""Shows how document filters interact when they run one after another, for every order in which they can run.

The states of the audit are the sets of filters that have already run, from none to all. A document is alive in a
state if it fails none of the state's filters, so one count of living documents per state says what any filter removes at any
point: the difference along the edge that adds it. Counting the paths that reach an edge's start and those that
leave its end gives the number of orders that use the edge, which weights its removals for the Shapley value. The
steps of each order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import saved

SPACES = "\t\n\x0b\x0c\r "
FILTERS = "ABCDE"


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each filter that needs nothing but the text.

    They are: under 200 words; under half of the words distinct; over 3% of the characters in A-Z; any of ``#$%&*|``.
    """
    spaced = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(spaced) < 200,
        100 * F.size(F.array_distinct(spaced)) < 50 * F.size(spaced),
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): how many documents of each language fail the same set of filters.

    ``failed`` has one bit per letter of ``FILTERS``. The last filter takes copies: texts that also occur under a smaller ``doc_id``.
    A null text counts as empty and a null language as ''. A row without an id comes after all others; rows
    with equal ids are no copies of each other. A document is good or toxic if any of its labels says so. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")))]
    judged = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text")
    ).select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("same"), sum(bits[1:], bits[0]).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    marked = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]).fillna(2**63 - 1, ["doc_id"])
    rows = saved(marked.groupBy("doc_id", "same", "part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("docs")), "failures")
    # Equal texts fail the same text filters, so of each text only the rows with the smallest id are moved out of the copies.
    kinds = ["part", "failed", "good", "toxic"]
    firsts = rows.groupBy("same").agg(F.min(F.struct("doc_id", *kinds, "docs")).alias("first")).select("first.*")
    is_copy = F.lit(1 << FILTERS.index("E"))
    counted = rows.select(*kinds, "docs", is_copy.alias("copy")).unionByName(
        firsts.select(*kinds, (-F.col("docs")).alias("docs"), is_copy.alias("copy"))
    ).unionByName(firsts.select(*kinds, "docs", F.lit(0).alias("copy")))

    def total(where: Column) -> Column:
        return F.sum(F.when(where, F.col("docs")).otherwise(0))

    return counted.groupBy("part", (F.col("failed") + F.col("copy")).alias("failed")).agg(
        F.sum("docs").alias("docs"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic")
    )


def orders_by_edge(filters: int) -> dict[tuple[int, int], int]:
    """How many orders of so many filters use each edge (state, filter), by counting paths forwards and backwards."""
    states = range(1 << filters)
    reaching, leaving = [0] * len(states), [0] * len(states)
    reaching[0] = leaving[-1] = 1
    for state in states:
        for i in range(filters):
            if state >> i & 1:
                reaching[state] += reaching[state ^ 1 << i]
    for state in reversed(states):
        for i in range(filters):
            if not state >> i & 1:
                leaving[state] += leaving[state | 1 << i]
    return {(s, i): reaching[s] * leaving[s | 1 << i] for s in states for i in range(filters) if not s >> i & 1}


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, from rows like those of :func:`document_failures`.

    (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley), all counts within the part.
    ``redundant`` documents fail the step's filter but were removed earlier, ``unique_fails`` fail no other one. ``shapley``
    is what the filter removes, summed over all orders.
    """
    every = (1 << len(filters)) - 1

    def living(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) == 0, F.col(count)).otherwise(0)) for s in range(every + 1)])

    alive = failures.groupBy("part").agg(*[living(c).alias(c) for c in ("docs", "good", "toxic")])

    def lost(count: str, state: int, i: int) -> Column:
        return F.col(count)[state] - F.col(count)[state | 1 << i]

    weights = orders_by_edge(len(filters))
    per_filter = [
        F.struct(
            lost("docs", 0, i).alias("failing"),
            lost("docs", every ^ 1 << i, i).alias("unique_fails"),
            sum((lost("docs", s, j) * n for (s, j), n in weights.items() if j == i), F.lit(0)).cast("long").alias("shapley"),
        )
        for i in range(len(filters))
    ]
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = alive.withColumn("filters", F.array(*per_filter)).withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))

    def state(last: Column) -> Column:
        return sum((F.when(F.instr("filter_order", c) <= last, 1 << i).otherwise(0) for i, c in enumerate(filters)), F.lit(0))

    own = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    steps = steps.withColumns({"before": state(F.col("step") - 1), "after": state(F.col("step")), "own": own})

    def removed(count: str) -> Column:
        return F.get(count, F.col("before")) - F.get(count, F.col("after"))

    own_filter = F.get(F.col("filters"), F.col("own"))
    return steps.select(
        "part", "filter_order", "step", F.get("docs", F.col("after")).alias("kept"), removed("docs").alias("removed"),
        (own_filter["failing"] - removed("docs")).alias("redundant"), own_filter["unique_fails"].alias("unique_fails"),
        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"), own_filter["shapley"].alias("shapley"),
    )
