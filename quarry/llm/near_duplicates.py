"""Finds all groups of texts linked by a Jaccard similarity of 0.75 or more over their 5-word shingles.

Texts with the same shingles are one set. If two sets are similar enough, then the first quarter
of each, in any fixed order, holds a shingle of the other, so only sets that share one there are compared. The order
puts shingles of common passages last; it changes the work, never the result.

First every set is checked against a few likely partners, which joins most copies into components. Only
sets that share a shingle but lie in different components are left. Each such group becomes a signature tree: a
node has the size range and the combined bitmap of its sets. A traversal of the
tree against itself drops pairs of nodes whose greatest possible overlap is too small, or which lie in one
component. It is done twice. The first time, only the likeliest pair of every two components is checked, since one link
joins them however many members they have. The second time, all pairs between the components still apart are, in the groups that had further pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bit_filter import bit_filter, passes
from quarry.llm.components import connected_components
from quarry.llm.words import counted_codes, mix, portions, word_hashes
from quarry.session import saved, ship_package

SHINGLE_WORDS = 5
SIMILAR = 75  # per cent
COMMON_SHINGLES = 1 << 18
COMMON_LEAST = 4
LEAST_BITS = 1024
BITS_PER_SHINGLE = 4  # at least, in the signature of one set
FANOUT = 8
GROUP_BLOCK = 2048
TOKEN_BITS = 44  # kept of a shingle to find sets that share it; a chance match costs one more check
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, first): the sorted distinct shingles of every text, and where each text's set begins."""
    words, first = word_hashes(texts)
    rolled = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * _FACTOR + words[i : i + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        else:  # fewer words: the whole sequence is the one shingle
            whole = np.full(1, b - a, dtype=np.uint64)
            for word in words[a:b]:
                whole = whole * _FACTOR + word
            sets.append(mix(whole)[: int(b > a)])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + _FACTOR))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of passages that many texts share, at most ``COMMON_SHINGLES``, and their counts; they only decide in which order sets are read."""
    counted = counted_codes(texts, lambda t: shingle_sets(t)[0].view(np.int64)).filter(F.col("n") >= COMMON_LEAST)
    table = saved(counted.orderBy(F.desc("n"), "code").limit(COMMON_SHINGLES), "common-shingles").toArrow()
    codes = table["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], table["n"].to_numpy()[order]


def _prefixes(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, text_key, set_id, n_shingles, prefix) for every row; ``prefix`` is the first quarter of its set and one more."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = np.append(shared.value[0], np.uint64(2**64 - 1)), np.append(shared.value[1], 0)
        for batch in batches:
            for rows in portions(batch["text"]):
                part = batch[rows]
                shingles, first = shingle_sets(part["text"])
                at = np.searchsorted(common, shingles)
                late = np.where(common[at] == shingles, counts[at], 0)
                prefixes = []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    own, last = shingles[a:b], late[a:b]
                    size = (b - a) * (100 - SIMILAR) // 100 + (b > a)
                    prefixes.append((own[np.argsort(last, kind="stable")] if last.any() else own)[:size])
                sizes = np.cumsum([0, *map(len, prefixes)])
                tokens = np.concatenate([np.zeros(0, np.uint64), *prefixes]) >> np.uint64(64 - TOKEN_BITS)
                columns = [
                    part["doc_id"], part["text_key"], pa.array(_set_ids(shingles, first)), pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), pa.array(tokens.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "set_id", "n_shingles", "prefix"])

    return docs.mapInArrow(run, "doc_id long, text_key long, set_id long, n_shingles long, prefix array<long>")


def _shared_tokens(rows: DataFrame) -> DataFrame:
    """(token, set_id): the prefix tokens that at least two sets share.

    Most tokens occur once. They are counted without their sets, and a filter keeps nearly all of them out of the second shuffle.
    """
    repeated = rows.select(F.explode("prefix").alias("token")).groupBy("token").count().filter("count > 1")
    shared = rows.sparkSession.sparkContext.broadcast(bit_filter(repeated, TOKEN_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prefix"]
            tokens = lists.flatten().to_numpy()
            sets = np.repeat(batch["set_id"].to_numpy(), np.diff(lists.offsets.to_numpy()))
            hit = passes(shared.value, tokens, TOKEN_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(tokens[hit]), pa.array(sets[hit])], ["token", "set_id"])

    found = rows.select("set_id", "prefix").mapInArrow(run, "token long, set_id long").distinct()
    found = saved(found, "tokens")
    several = found.groupBy("token").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).filter("first < last")
    return found.join(several.select("token"), "token")


def _full_sets(docs: DataFrame, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, n, signature, shingles) of the ``wanted`` sets and perhaps a few others; a set comes once per task that meets it.

    ``rows`` says which text has which set, so that only those texts are cut into shingles again.
    """
    keys = rows.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(keys.select("text_key"), 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            texts = batch["text"].filter(pa.array(passes(shared.value, batch["text_key"].to_numpy(), 64)))
            for part in portions(texts):
                shingles, first = shingle_sets(texts[part])
                ids = _set_ids(shingles, first)
                new = [i for i in range(len(ids)) if ids[i] not in done and not done.add(ids[i])]
                sets = [shingles[first[i] : first[i + 1]] for i in new]
                columns = [
                    pa.array(ids[new]), pa.array(np.diff(first)[new]), pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "signature", "shingles"])

    return docs.select("text", "text_key").mapInArrow(run, "set_id long, n long, signature binary, shingles array<long>")


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the shingles, with a power of two of bits that grows with their number."""
    width = max(LEAST_BITS, 1 << (len(shingles) * BITS_PER_SHINGLE).bit_length())
    bits = np.zeros(width, dtype=np.uint8)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The signature that the set has in a smaller number of 64-bit words."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def possibly_similar(a: np.ndarray, b: np.ndarray, m: int, n: int) -> bool:
    """False if no two sets of ``m`` and ``n`` shingles with these signatures can be similar enough."""
    words = min(len(a), len(b))
    a, b = folded(a, words), folded(b, words)
    absent_a, absent_b = int(np.bitwise_count(a & ~b).sum()), int(np.bitwise_count(b & ~a).sum())
    return min(m - absent_a, n - absent_b) * (100 + SIMILAR) >= SIMILAR * (m + n)


def tree_candidates(sizes: np.ndarray, signatures: np.ndarray, components: np.ndarray, likeliest: bool = False) -> tuple[np.ndarray, bool]:
    """Pairs (rows of a 2-column array) from different components whose sets may be similar enough, and whether these are all.

    With ``likeliest``, only the pair with the greatest possible similarity of every two components.
    Level 0 holds the sets, ordered by component and size; a node of the next level combines ``FANOUT`` neighbours.
    """
    order = np.lexsort((sizes, components))
    low = high = sizes[order]
    bits, group = signatures[order], components[order]
    spare = sizes[order] - np.bitwise_count(bits).sum(axis=1)  # shingles beyond the first of each bit
    levels = [(low, high, bits, spare, group, group)]
    while len(low) > FANOUT:
        at = np.arange(0, len(low), FANOUT)
        low, high, bits, spare, first, last = levels[-1]
        low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        bits, spare = np.bitwise_or.reduceat(bits, at, axis=0), np.maximum.reduceat(spare, at)
        levels.append((low, high, bits, spare, np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))

    def overlaps(pairs: np.ndarray, level: int) -> np.ndarray:
        _, high, bits, spare, _, _ = levels[level]
        a, b = pairs.T
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1) + np.minimum(spare[a], spare[b])
        return np.minimum(overlap, np.minimum(high[a], high[b]))

    def best(pairs: np.ndarray) -> np.ndarray:
        a, b = pairs.T  # sets are ordered by component, so a's is the smaller one
        ranked = np.lexsort((-overlaps(pairs, 0) / (sizes[order[a]] + sizes[order[b]]), group[b], group[a]))
        ends = np.stack([group[a], group[b]], axis=1)[ranked]
        return pairs[ranked[np.append(True, (ends[1:] != ends[:-1]).any(axis=1))[: len(pairs)]]]

    def possible(pairs: np.ndarray, level: int) -> np.ndarray:
        low, _, _, _, first, last = levels[level]
        a, b = pairs.T
        overlap = overlaps(pairs, level)
        enough = overlap * (100 + SIMILAR) >= SIMILAR * (low[a] + low[b])
        return pairs[enough & ~((first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b]))]

    top = len(levels) - 1
    left, right = np.triu_indices(len(levels[top][0]))
    waiting, found, total = [(top, np.stack([left, right], axis=1))], [], 0
    while waiting:
        level, pairs = waiting.pop()
        if len(pairs) > 50_000:  # bounded memory: halves are walked one after the other
            waiting += [(level, pairs[: len(pairs) // 2]), (level, pairs[len(pairs) // 2 :])]
            continue
        pairs = possible(pairs, level)
        if level == 0:
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
            total += len(pairs)
            found.append(best(pairs) if likeliest else pairs)
        elif len(pairs):
            child = np.arange(FANOUT)
            a = (pairs[:, 0, None, None] * FANOUT + child[:, None]) + 0 * child
            b = (pairs[:, 1, None, None] * FANOUT + child) + 0 * child[:, None]
            below = np.stack([a.ravel(), b.ravel()], axis=1)
            count = len(levels[level - 1][0])
            waiting.append((level - 1, below[(below[:, 0] <= below[:, 1]) & (below[:, 1] < count)]))
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    pairs = best(pairs) if likeliest else pairs
    return order[pairs], len(pairs) == total


def _group_candidates(groups: DataFrame, likeliest: bool) -> DataFrame:
    """(a, b, token): candidate pairs of every group in ``groups``, as in :func:`tree_candidates`.

    Rows with a ``token`` hold no pair; they name a group that has further pairs.
    """

    def pairs(table: pa.Table) -> tuple[list[np.ndarray], list[int]]:
        part, tokens, more = table["part"].to_numpy(), table["token"].to_numpy(), []
        ids, sizes, components = (table[c].to_numpy() for c in ("set_id", "n", "component"))
        bits = [np.frombuffer(x, dtype=np.uint64) for x in table["signature"].to_pylist()]
        edges, found = np.flatnonzero(np.diff(part)) + 1, []
        for a, b in zip([0, *edges], [*edges, len(part)]):
            if b - a > 1:
                words = min(map(len, bits[a:b]))
                pairs, complete = tree_candidates(sizes[a:b], np.stack([folded(x, words) for x in bits[a:b]]), components[a:b], likeliest)
                pairs = pairs + a
                if not complete:
                    more.append(int(tokens[a]))
                if max(map(len, bits[a:b])) > words:
                    enough = [possibly_similar(bits[i], bits[j], sizes[i], sizes[j]) for i, j in pairs.tolist()]
                    pairs = pairs[np.array(enough, dtype=bool)]
                found.append(ids[pairs])
        return found, more

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def answer(table: pa.Table) -> pa.RecordBatch:
            found, more = pairs(table)
            found = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=0)
            a, b = ([*found[:, side].tolist(), *[None] * len(more)] for side in (0, 1))
            columns = [a, b, [None] * len(found) + more]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "token"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*waiting, batch])
            part = table["part"].to_numpy()
            done = int(np.searchsorted(part, part[-1]))  # the last group may go on in the next batch
            yield answer(table.slice(0, done))
            waiting = table.slice(done).to_batches()
        if waiting:
            yield answer(pa.Table.from_batches(waiting))

    return groups.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long, token long").distinct()


def _likely_partners(postings: DataFrame) -> DataFrame:
    """(a, b): a few partners for every set. Each token names four of its sets; a set takes those that most of its tokens name."""
    mixed = F.xxhash64("set_id")
    named = [F.min("set_id"), F.max("set_id"), F.min_by("set_id", mixed), F.max_by("set_id", mixed)]
    leaders = postings.groupBy("token").agg(F.array(*named).alias("leaders"))
    counted = postings.join(leaders, "token").select("set_id", F.posexplode("leaders").alias("kind", "leader")).filter("set_id <> leader")
    counted = counted.groupBy("set_id", "kind", "leader").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("set_id", "kind").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    return best.select(F.greatest("set_id", "leader").alias("a"), F.least("set_id", "leader").alias("b")).distinct()


def _maybe_similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` whose sizes and signatures allow enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x, dtype=np.uint64) for x in batch[c].to_pylist()] for c in ("a_bits", "b_bits"))
            m, n = batch["a_n"].to_pylist(), batch["b_n"].to_pylist()
            enough = [possibly_similar(*x) for x in zip(a, b, m, n)]
            yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(f"{side}_n"), F.col("signature").alias(f"{side}_bits")), side)
    return pairs.select("a", "b", "a_n", "b_n", "a_bits", "b_bits").mapInArrow(run, "a long, b long")


def _similar(pairs: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets are similar enough, by their exact overlap."""
    pairs = saved(pairs, "candidate-pairs")
    named = pairs.select("a").union(pairs.select("b")).toDF("set_id")
    sets = saved(_full_sets(docs, rows, named).select("set_id", "shingles").join(named, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - both
    return saved(pairs.join(left, "a").join(right, "b").filter(both * 100 >= union * SIMILAR).select("a", "b"), "links")


def _apart(postings: DataFrame, components: DataFrame, signatures: DataFrame) -> DataFrame:
    """(part, token, set_id, component, n, signature): the groups of sets that share a token and lie in several components.

    Equal groups come once. A group larger than ``GROUP_BLOCK`` is cut into blocks, and each two blocks are one part.
    """
    placed = postings.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = saved(placed.withColumn("component", F.coalesce("component", "set_id")), "placed")
    low, high = F.pmod("set_id", F.lit(1 << 31)), F.pmod(F.xxhash64("set_id"), F.lit(1 << 31))
    mixed = placed.groupBy("token").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count(F.lit(1)).alias("n"), F.sum(low).alias("x"), F.sum(high).alias("y")
    )
    groups = mixed.filter("first < last").groupBy("n", "x", "y").agg(F.min("token").alias("token"))
    blocks = F.ceil(F.col("n") / GROUP_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = placed.join(groups.select("token", blocks.alias("blocks")), "token").withColumn("own", own).withColumn("other", other)
    part = F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other"))
    return members.select(part.alias("part"), "token", "set_id", "component").join(signatures, "set_id")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component) for every row of ``docs``; ``text_key`` is a hash of the text.

    Rows with the same ``component`` are linked, directly or through others. A text without words has no shingles and a null component.
    Repeated rows and rows without an id are texts like any other; other columns are not read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    rows = saved(_prefixes(docs, common_shingles(docs.select("text"))), "prefixes")

    postings = saved(_shared_tokens(rows), "shared-tokens")
    signatures = saved(_full_sets(docs, rows, postings).drop("shingles").dropDuplicates(["set_id"]), "signatures")

    components = connected_components(_similar(_maybe_similar(_likely_partners(postings), signatures), docs, rows))
    for likeliest in (True, False):
        candidates = saved(_group_candidates(_apart(postings, components, signatures), likeliest), "group-candidates")
        links = _similar(candidates.filter("token is null").select("a", "b"), docs, rows)
        components = connected_components(components.toDF("a", "b").union(links))
        postings = postings.join(candidates.select("token"), "token", "left_semi")

    found = rows.drop("prefix").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return found.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"))


def smallest_ids(groups: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): each row with the smallest document id of its group, its own if it has none."""
    smallest = groups.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(smallest, "component", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row with the smallest id stays (a missing id counts as smallest).

    Texts without words all stay.
    """
    groups = near_duplicate_groups(docs).filter("component is not null")
    kept = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    worded = docs.filter(has_words).select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    chosen = worded.join(saved(kept, "kept-documents"), same, "left_semi").dropDuplicates(["id", "key"]).select("document.*")
    return chosen.union(docs.filter(~has_words))
