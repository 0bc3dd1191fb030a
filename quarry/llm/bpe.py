"""Byte-pair encoding and decoding of whole texts with the vocabulary of a tokenizer file.

A text is normalised and split into pieces as the file's own rules say. Each
piece becomes a doubly linked list of symbols; a priority queue holds the rank of every
adjacent pair that can merge, lowest rank first. An entry whose pair has changed
since it was queued is stale and is skipped. Decoding looks up the vocabulary
string of each id and puts the strings together.

The rules covered are those of lower-casing word vocabularies: canonical
composition, lower case, pieces found by one pattern, and an end-of-word mark on
the last symbol of a piece.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokenizer_files import byte_letters, read_tokenizer
from quarry.session import ship_package

CACHED_ENTRIES = 400_000  # per cache and worker; a cache starts anew when full
CACHED_LENGTH = 40
_SHIFT = 20
_SPACES = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")  # str.split takes these for white space, the vocabulary's rules do not


class PieceEncoder:
    """Encodes texts with the vocabulary, merges and special strings of a tokenizer file (given as its JSON text)."""

    def __init__(self, spec_json: str):
        spec = json.loads(spec_json)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] << _SHIFT | vocab[right]] = rank
            self.made.append(vocab[left + right])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | special).items()}
        self.special = {s: (1, str(i), self.decode([i])) for s, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) + ")") if special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.cache: dict[str, tuple[int, str, str]] = {}
        self.words: dict[str, tuple[int, str, str]] = {}

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece."""
        data = piece.encode("utf-8")
        inner = self.inner
        ids = [inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        n = len(ids)
        ranks, made = self.ranks, self.made
        queue = []
        for at in range(n - 1):
            rank = ranks.get(ids[at] << _SHIFT | ids[at + 1])
            if rank is not None:
                queue.append(rank << 32 | at)
        if not queue:
            return ids
        heapq.heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while queue:
            entry = heapq.heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            right = after[at]
            if ids[at] < 0 or right >= n or ranks.get(ids[at] << _SHIFT | ids[right]) != rank:
                continue  # stale: one of the two symbols has merged meanwhile
            new = ids[at] = made[rank]
            ids[right] = -1
            following = after[at] = after[right]
            before[following] = at
            left = before[at]
            if left >= 0 and (rank := ranks.get(ids[left] << _SHIFT | new)) is not None:
                heapq.heappush(queue, rank << 32 | left)
            if following < n and (rank := ranks.get(new << _SHIFT | ids[following])) is not None:
                heapq.heappush(queue, rank << 32 | at)
        return [i for i in ids if i >= 0]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, a space between two of them."""
        return " ".join([self.strings[i] for i in ids])

    def _piece(self, piece: str) -> tuple[int, str, str]:
        ids = self.merge(piece)
        return _keep(self.cache, piece, (len(ids), " ".join(map(str, ids)), self.decode(ids)))

    def _word(self, word: str) -> tuple[int, str, str]:
        known, make = self.cache.get, self._piece
        return _keep(self.words, word, _joined([known(p) or make(p) for p in self.pieces(word)]))

    def _plain(self, text: str) -> list[tuple[int, str, str]]:
        """No piece holds white space, so every word is encoded by itself and kept for its next use."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = _SPACES.split(text) if _SEPARATORS.search(text) else text.split()
        known, make = self.words.get, self._word
        return [known(w) or make(w) for w in words if w]

    def encode(self, text: str) -> tuple[int, str, str]:
        """(number of ids, decimal ids joined by spaces, decoded text)."""
        if self.special_pattern is not None and "<" in text:
            found = []
            for part in self.special_pattern.split(text):
                found += [self.special[part]] if part in self.special else self._plain(part)
        else:
            found = self._plain(text)
        return _joined(found)


def _joined(parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    if len(parts) == 1:
        return parts[0]
    return sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


def _keep(cache: dict, key: str, value: tuple[int, str, str]) -> tuple[int, str, str]:
    if len(key) <= CACHED_LENGTH:
        if len(cache) >= CACHED_ENTRIES:
            cache.clear()
        cache[key] = value
    return value


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, decoded) for every row of ``docs``.

    ``token_ids`` holds the decimal ids joined by single spaces; ``decoded`` is
    what these ids decode to. A null or empty text has no ids and decodes to
    an empty text. Repeated rows and null ids stay as they are; other columns are not read.
    """
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [encoder.encode(t or "") for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())],
                    ["doc_id", "n_tokens", "token_ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, token_ids string, decoded string"
    )
