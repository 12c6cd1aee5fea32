"""Secret scanning with an inverted index of trigrams.

Each rule is a regular expression.  From its parts that must occur literally follow the
trigrams a matching text must hold, as alternatives of sets.  Every batch of texts gets an
index from those trigrams to the texts that hold them; intersecting its postings leaves the
few candidates on which the expression itself runs.  A rule without a mandatory trigram
(a bare character class) runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.textarrays import lower, text_chunks
from enrichflow.sources.tables import read_table

#: Literal spellings of one stretch of a rule are followed up to this many.
MOST_SPELLINGS = 64
ANYTHING = [frozenset()]


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds what may be a secret; a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @cached_property
    def matcher(self) -> re.Pattern:
        return re.compile(self.pattern.encode(), re.IGNORECASE if self.any_case else 0)

    @cached_property
    def trigrams(self) -> list[frozenset[str]]:
        return mandatory_trigrams(self.pattern)


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run shorter than 16 never counts, so the expression skips it at once.
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _spelled(strings: set[str]) -> list[frozenset[str]]:
    """What a text holds that holds one of the strings."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return ANYTHING if frozenset() in sets else sorted(sets, key=sorted)


def _both(a: list[frozenset[str]], b: list[frozenset[str]]) -> list[frozenset[str]]:
    if len(a) * len(b) > MOST_SPELLINGS:
        return min(a, b, key=len)
    return list({x | y for x, y in product(a, b)})


def _analyse(parts) -> tuple[set[str] | None, list[frozenset[str]]]:
    """All strings the parts can match, if few, and the trigrams that any match holds."""
    needs, run, exact = ANYTHING, {""}, True
    for op, value in parts:
        own, inner = None, ANYTHING
        match str(op):
            case "LITERAL":
                own = {chr(value).lower()}
            case "IN" if all(str(kind) == "LITERAL" for kind, _ in value):
                own = {chr(code).lower() for _, code in value}
            case "SUBPATTERN":
                own, inner = _analyse(value[-1])
            case "BRANCH":
                choices = [_analyse(branch) for branch in value[1]]
                if all(strings is not None for strings, _ in choices):
                    own = set().union(*(strings for strings, _ in choices))
                inner = list({need for _, each in choices for need in each})
                inner = ANYTHING if frozenset() in inner else inner
            case "MAX_REPEAT":
                least, most, repeated = value
                own, inner = _analyse(repeated)
                if (least, most) == (0, 1) and own is not None:
                    own = own | {""}
                elif (least, most) != (1, 1):
                    own = None
                inner = inner if least else ANYTHING
        if own is not None and len(own) * len(run) <= MOST_SPELLINGS:
            run = {a + b for a, b in product(run, own)}
            continue
        needs = _both(_both(needs, _spelled(run)), inner)
        run, exact = {""}, False
    return (run if exact else None), _both(needs, _spelled(run))


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams, one of which every match holds in full."""
    return _analyse(re._parser.parse(pattern))[1]


class TrigramIndex:
    """Which texts of a batch hold each of the trigrams that the rules ask for."""

    def __init__(self, rules: Sequence[Rule]):
        asked = sorted({t for rule in rules for need in rule.trigrams for t in need})
        self.number = {t: i for i, t in enumerate(asked)}
        self.codes = np.zeros(1 << 24, np.uint8 if len(asked) < 255 else np.uint16)
        for t, i in self.number.items():
            a, b, c = t.encode("latin-1")
            self.codes[a << 16 | b << 8 | c] = i + 1

    def fill(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.texts = len(offsets) - 1
        if len(data) < 3:
            self.postings = [np.zeros(0, np.int64)] * len(self.number)
            return
        small = lower(data).astype(np.int32)
        found = self.codes[small[:-2] << 16 | small[1:-1] << 8 | small[2:]]
        places = np.flatnonzero(found)
        holders = np.searchsorted(offsets, places, "right") - 1
        self.postings = [np.unique(holders[found[places] == i + 1]) for i in range(len(self.number))]

    def candidates(self, needs: list[frozenset[str]]) -> np.ndarray:
        """The texts that hold all trigrams of one alternative."""
        held = np.zeros(self.texts, bool)
        for need in needs:
            if not need:
                return np.arange(self.texts)
            counts = np.bincount(np.concatenate([self.postings[self.number[t]] for t in need]), minlength=self.texts)
            held |= counts == len(need)
        return np.flatnonzero(held)


def _find(rules: Sequence[Rule], index: TrigramIndex, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """(start, rule number, end) in bytes of every secret, by text, in that order."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    whole = data.tobytes()
    index.fill(data, offsets)
    for number, rule in enumerate(rules):
        for i in index.candidates(rule.trigrams):
            text = whole[offsets[i]:offsets[i + 1]]
            for m in rule.matcher.finditer(text):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found.setdefault(int(i), []).append((m.start(), number, m.end()))
    return {i: sorted(spans) for i, spans in found.items()}


def _spans(rules: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                found = _find(rules, index, data, offsets)
                rows = [[] for _ in range(len(offsets) - 1)]
                for i, spans in found.items():
                    # Patterns are ASCII, so a byte position less the continuation bytes before it counts characters.
                    inner = np.cumsum((data[offsets[i]:offsets[i + 1]] & 0xC0) == 0x80)
                    rows[i] = [{"kind": rules[k].kind, "start": int(a - inner[a]), "end": int(b - inner[b - 1])} for a, k, b in spans]
                yield pa.record_batch({"doc_id": batch.column(0).slice(first, len(rows)), "spans": pa.array(
                    rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))})
    return run


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row: kind, start and end (exclusive) of each secret in its whole text.

    Positions count characters; spans are in order of start, then of the rules.  Matches of
    one rule do not overlap, those of several may.  Null and empty texts have no spans.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _spans(tuple(rules)), "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def _redacted(rules: Sequence[Rule], mark: bytes, column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(column)):
                part = batch.slice(first, len(offsets) - 1)
                found = _find(rules, index, data, offsets)
                if found:
                    texts = part.column(column).to_pylist()
                    for i, spans in found.items():
                        text, kept, at = data[offsets[i]:offsets[i + 1]].tobytes(), [], 0
                        for start, _, end in spans:
                            if end > at:
                                kept += [text[at:start], mark] if start >= at else []
                                at = end
                        texts[i] = b"".join([*kept, text[at:]]).decode()
                    part = part.set_column(column, batch.schema.names[column], pa.array(texts, batch.schema.field(column).type))
                yield part
    return run


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets by one mark.

    All rows and columns stay as they are otherwise; ``n_chars``, if there, follows the text.
    """
    clean = docs.mapInArrow(_redacted(tuple(rules), mark.encode(), docs.columns.index("text")), docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places and all places."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_listing(of(*kinds)).cast("binary"), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans"))
