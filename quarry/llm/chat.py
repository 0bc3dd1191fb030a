"""Chat formatting: conversations in several table layouts become one marked-up text format.

The nested field paths of a table, hashed, say which layout it has; a declarative
mapping for that layout turns its rows into turns (conversation, position, role,
text). Every turn is then written as ``<|turn|>role<|text|>text<|end|>``. A ``<|`` inside a
role or text gets a backslash in between, and one more where there are some
already, so markers stay unique and the change can be undone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` marks the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _turn(at, role: Column | str, text: str) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.lit(at).cast("long").alias("turn"), role.cast("string").alias("role"), F.col(text).cast("string").alias("text"))


def _listed(items: str, role: str, text: str) -> Column:
    return F.transform(
        F.col(items), lambda m, i: F.struct(i.cast("long").alias("turn"), m[role].cast("string").alias("role"), m[text].cast("string").alias("text"))
    )


def _one_turn() -> Column:
    return F.array(F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")))


def _instruction() -> Column:
    question = F.concat_ws("\n\n", F.col("instruction"), F.when(F.col("input") != "", F.col("input")))
    asked = F.struct(F.lit(0).cast("long").alias("turn"), F.lit("user").alias("role"), question.alias("text"))
    return F.array(asked, _turn(1, TRAINED_ROLE, "output"))


# The known layouts: their field paths, and the turns of one row.
LAYOUTS = [
    (("conv_id", "turn", "role", "text"), _one_turn),
    (("conv_id", "messages[].role", "messages[].content"), lambda: _listed("messages", "role", "content")),
    (("conv_id", "conversations[].from", "conversations[].value"), lambda: _listed("conversations", "from", "value")),
    (("conv_id", "prompt", "response"), lambda: F.array(_turn(0, "user", "prompt"), _turn(1, TRAINED_ROLE, "response"))),
    (("conv_id", "instruction", "input", "output"), _instruction),
]
MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def canonical_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) from a table in any known layout; columns that no layout names are ignored."""
    present = set(field_paths(records.schema))
    for paths, _ in sorted(LAYOUTS, key=lambda layout: -len(layout[0])):
        turns = MAPPINGS.get(fingerprint(present.intersection(paths)))
        if turns is not None:
            return records.select(F.col("conv_id"), F.inline(turns()))
    raise ValueError(f"no mapping for a table with the fields {sorted(present)}")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(*sources: DataFrame) -> DataFrame:
    """(conv_id, segments): one row per conversation over all ``sources``.

    The segments joined are the formatted text. Those with ``loss`` true are the assistant's
    texts, which training learns from. Turns come in order of their number, equal numbers by role and text. Null roles and
    texts count as empty; rows without a conversation id form one conversation. A repeated row is a repeated turn.
    """
    turns = canonical_turns(sources[0])
    for other in sources[1:]:
        turns = turns.unionByName(canonical_turns(other))
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.select("conv_id", F.struct("turn", role, text).alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def written(t: Column) -> Column:
        trained = t["role"] == TRAINED_ROLE
        return F.array(
            F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), trained.alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return ordered.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted text holds."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>|<\|end\|>"), lambda p: F.contains(p, F.lit(TEXT)))

    def turn(part: Column) -> Column:
        halves = F.split(part, r"<\|text\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from the formatted text: all turns, and the text that training learns from."""
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", formatted_text(F.col("segments")).alias("formatted"), F.array_join(learnt, "").alias("learnt"))
    turns = read.withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
