"""Personal data in texts: weak labelers vote on candidate spans, and their agreement trains a classifier.

Five labelers look at every candidate: a fixed pattern, a check of its digits or
letters, a gazetteer of known prefixes and endings, the words before it, and its
surroundings. No labels are needed: expectation-maximisation over the counts of all vote patterns
estimates how reliable each labeler is and how likely each pattern marks real
personal data. A logistic regression on the votes, fitted to these likelihoods, decides.

Spans that match the base patterns and pass their checks are always kept. The
candidates beside them are well-formed numbers inside runs that fail as a whole,
national phone numbers, and credentials.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import saved, ship_package

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELERS = ["pattern", "check", "gazetteer", "cue", "isolation"]
NO, YES, ABSTAIN = 0, 1, 2

# Each starts where a run of its characters starts, so long runs are read once.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE_CARD = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7})(?![0-9])")
LOOSE_PHONE = re.compile(r"(?<![0-9+(])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(
    r"\b(?:AKIA[0-9A-Z]{16}\b|(?:password|passwd|secret|token|api_key|apikey)[ ]?[=:][ ]?[\"']?[^\s\"']{8,}+[\"']?)", re.IGNORECASE
)

# Endings of common mail domains, first digits of card issuers, country calling codes, prefixes of credentials.
GAZETTEER = {
    "email": re.compile(r"\.(com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|eu|us|ca|au|ch|at|be|jp|br|in|mx)\Z", re.IGNORECASE),
    "ip": re.compile(r"(?!0)"),
    "card": re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38"),
    "phone": re.compile(r"\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(|[2-9]"),
    "secret": re.compile(r"AKIA|password|passwd|secret|token|api", re.IGNORECASE),
}
CUES = {
    "email": re.compile(r"mail|contact|write to|@", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.IGNORECASE),
    "card": re.compile(r"card|visa|payment|credit", re.IGNORECASE),
    "phone": re.compile(r"phone|tel\b|call|mobile|fax", re.IGNORECASE),
    "secret": re.compile(r"login|credential|access|key", re.IGNORECASE),
}
OTHER_NUMBERS = re.compile(r"\b(version|isbn|issn|section|chapter|figure|order|invoice|serial|article|no)\b[ .:#]*\Z", re.IGNORECASE)
CUE_LENGTH = 30

SPAN = "struct<kind:string,start:int,end:int,base:boolean,votes:int>"
SMOOTHING = 2.0
EM_ROUNDS = 50


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind == "email" or any(c.isdigit() for c in text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four base patterns that pass their checks, by kind and start."""
    found = [("email", s, e) for s, e in _emails(text)] if "@" in text else []
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def _votes(kind: str, text: str, start: int, end: int, base: bool) -> int:
    span, before = text[start:end], text[max(0, start - CUE_LENGTH) : start]
    cue = NO if OTHER_NUMBERS.search(before) else YES if CUES[kind].search(before) else ABSTAIN
    apart = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
    known = GAZETTEER[kind].search(span) if kind == "email" else GAZETTEER[kind].match(span)
    votes = [YES if base else ABSTAIN, YES if _valid(kind, span) else NO, YES if known else NO, cue, YES if apart else NO]
    return sum(v * 3**i for i, v in enumerate(votes))


def candidates(text: str) -> list[tuple[str, int, int, bool, int]]:
    """(kind, start, end, base, votes) of all base spans and of further candidates that overlap nothing before them.

    Only a credential may overlap others, since its value can hold an address or a number.
    """
    base = base_spans(text)
    taken, further = bytearray(len(text)), []
    for _, s, e in base:
        taken[s:e] = b"\1" * (e - s)
    for kind, pattern in (("phone", LOOSE_PHONE), ("card", LOOSE_CARD), ("secret", SECRET)):
        for m in pattern.finditer(text):
            s, e = m.span()
            if kind == "secret" or taken.find(1, s, e) < 0:
                taken[s:e] = b"\1" * (e - s)
                further.append((kind, s, e))
    spans = [(k, s, e, True) for k, s, e in base] + [(k, s, e, False) for k, s, e in further]
    spans.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
    return [(k, s, e, b, _votes(k, text, s, e, b)) for k, s, e, b in spans]


def candidate_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``, with the votes on each span packed in base 3."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("votes", pa.int32())]))
        names = ["kind", "start", "end", "base", "votes"]
        for batch in batches:
            spans = [[dict(zip(names, c)) for c in candidates(t or "")] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans array<{SPAN}>")


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Likelihood that each vote pattern marks a true span, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler. A labeler is described by how often it
    votes yes, no or not at all on true and on false spans, starting from the view that it is mostly right.
    """
    right = np.array([0.15, 0.7, 0.15])
    table = np.stack([np.tile([0.6, 0.2, 0.2], (votes.shape[1], 1)), np.tile(right, (votes.shape[1], 1))])  # [truth, labeler, vote]
    prior, labeler = np.array([0.3, 0.7]), np.arange(votes.shape[1])
    start = table.copy()
    for _ in range(EM_ROUNDS):
        logs = np.log(prior)[:, None] + np.log(table[:, labeler, votes]).sum(axis=2)
        likely = 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        for truth, weight in ((0, counts * (1 - likely)), (1, counts * likely)):
            for vote in (NO, YES, ABSTAIN):
                table[truth, :, vote] = ((votes == vote) * weight[:, None]).sum(axis=0)
            table[truth] += SMOOTHING * start[truth] * (1 + 0.05 * weight.sum())
            table[truth] /= table[truth].sum(axis=1, keepdims=True)
            prior[truth] = weight.sum() + SMOOTHING
        prior /= prior.sum()
    return likely


def fit_classifier(votes: np.ndarray, counts: np.ndarray, likely: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic regression on the votes, fitted to the estimated likelihoods; returns each pattern's probability."""
    inputs = np.concatenate([(votes == YES), (votes == NO), np.ones((len(votes), 1))], axis=1).astype(float)
    share, weights = counts / counts.sum() + 1 / len(counts), np.zeros(inputs.shape[1])
    for _ in range(steps):
        guess = 1.0 / (1.0 + np.exp(-inputs @ weights))
        weights += 1.0 * (inputs.T @ (share * (likely - guess)) - 1e-4 * weights)
    return 1.0 / (1.0 + np.exp(-inputs @ weights))


def accepted_patterns(spans: DataFrame) -> dict[str, list[int]]:
    """Per kind, the vote patterns that mark personal data, learnt from all spans.

    Only the counts of the patterns, at most 243 a kind, reach the driver.
    """
    counted = spans.select(F.inline("spans")).groupBy("kind", "votes").count().collect()
    accepted = {}
    for kind in KINDS:
        rows = sorted((r["votes"], r["count"]) for r in counted if r["kind"] == kind)
        if rows:
            codes, counts = (np.array(c) for c in zip(*rows))
            votes = codes[:, None] // 3 ** np.arange(len(LABELERS)) % 3
            sure = fit_classifier(votes, counts, estimate_reliabilities(votes, counts))
            accepted[kind] = [int(c) for c, p in zip(codes, sure) if p >= 0.5]
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: kind, start, end (code points, end exclusive) and whether a base pattern found it.

    Spans are ordered by kind as in ``KINDS``, then by start. A null or empty text has none. Repeated rows are
    reported as often as they occur; other columns are not read.
    """
    spans = saved(candidate_spans(docs), "personal-data")
    accepted = accepted_patterns(spans)

    def real(span: Column) -> Column:
        found = span["base"]
        for kind, codes in accepted.items():
            found = found | ((span["kind"] == kind) & span["votes"].isin(codes))
        return found

    return spans.select("doc_id", F.filter("spans", real).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span replaced by its kind in angle brackets; all other columns stay as they are."""
    accepted = accepted_patterns(saved(candidate_spans(docs), "personal-data"))
    at = docs.columns.index("text")

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        spans = sorted((s, e, k) for k, s, e, base, votes in candidates(text) if base or votes in accepted.get(k, ()))
        parts, done = [], 0
        for start, end, kind in spans:
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, batch.schema.field(at), pa.array([mask(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
