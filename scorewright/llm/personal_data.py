"""Personal data and secrets in texts: known forms, and more found by context.

Known forms (addresses of mail and machines, card and phone numbers, long keys)
seed a graph of patterns and instances. A pattern is what stands around a token:
the two words before it, the word before it, or the word after it. It is trusted
for a kind of data if most of the distinct tokens found in it are known instances
of that kind. Trusted patterns make their other tokens known, which may earn trust
for further patterns, round by round. Only occurrences with digits or an @ enter
the graph, never texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.batches import stored

KINDS = ("email", "ip", "card", "phone", "secret")
SECRET = 4
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KEY = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{32,128}(?![A-Za-z0-9_])")
# What a learned pattern may name: a word with a digit or an @, or the spelled-out form of one.
# Every word is tried once, at its start, so long words take no longer than short ones.
TOKEN = re.compile(r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*|\S(?:(?![(\[]at[)\]])\S)*+[(\[]at[)\]]\S+)")
AT = re.compile(r"@|[(\[]at[)\]]")
WORD = re.compile(r"\S+")
WORD_PART = 80  # characters of a word, those next to the token, that count in a pattern
WORD_START = re.compile(rf"\S{{1,{WORD_PART}}}")
OCCURRENCES = "array<struct<kind:int,start:int,end:int,value:string,contexts:array<string>>>"


def emails(text: str):
    """Spans as a leftmost search for local part, @ and dotted domain gives
    them. Starting from each @ keeps long runs of letters cheap."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = max(at + 1, free)


def luhn(digits: str) -> bool:
    doubled = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all fixed forms, by kind and start."""
    spans = [(0, *s) for s in emails(text)]
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


def secrets(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of keys: 32 to 128 letters and digits, several of each."""
    return [(SECRET, *m.span()) for m in KEY.finditer(text)
            if sum(map(str.isdigit, m[0])) >= 3 and sum(map(str.isalpha, m[0])) >= 3]


class Surroundings:
    """The words around places of one text, in lower case."""

    def __init__(self, text: str):
        self.text, self.words = text, None

    def before(self, start: int) -> list[str]:
        near = self.text[max(start - 2 * WORD_PART, 0):start].split()
        if len(near) < 3 and start > 2 * WORD_PART:  # a long word or gap: look the words up
            if self.words is None:
                self.words = [m.span() for m in WORD.finditer(self.text)]
            last = bisect_left(self.words, (start,))
            near = [self.text[max(a, min(b, start) - WORD_PART):min(b, start)] for a, b in self.words[max(last - 2, 0):last]]
        return [w[-WORD_PART:].lower() for w in near[-2:]]

    def after(self, end: int) -> str:
        found = WORD_START.search(self.text, end)
        return found[0].lower() if found else ""

    def patterns(self, start: int, end: int) -> list[str]:
        before, after = self.before(start), self.after(end)
        found = [f"{' '.join(before[i:])} _" for i in range(len(before))]
        return found + [f"_ {after}"] if after else found


def fits(kind: int, value: str) -> bool:
    """Whether a token can be an unusual spelling of a kind."""
    digits = sum(c.isdigit() for c in value)
    if kind == 0 or AT.search(value):
        return kind == 0 and AT.search(value) is not None
    if kind == 1:
        return digits >= 4 and sum(not c.isalnum() for c in value) >= 3
    if kind == SECRET:
        return len(value) >= 8 and digits >= 2 and any(map(str.isalpha, value))
    return digits >= (13 if kind == 2 else 7) and not any(map(str.isalpha, value))


def merged(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the text that spans cover, in order."""
    starts, ends = [], []
    for _, a, b in sorted(spans, key=lambda s: s[1:]):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def occurrences(text: str) -> list[tuple]:
    """Known forms with their kind, and all other tokens that a learned
    pattern may name with kind null, in the order of OCCURRENCES."""
    spans, around = fixed_spans(text) + secrets(text), Surroundings(text)
    found = [(k, a, b, text[a:b].lower(), around.patterns(a, b)) for k, a, b in spans]
    starts, ends = merged(spans)
    for m in TOKEN.finditer(text):
        value = m[0].strip(".,;:!?\"'()[]<>")
        start = m.start() + m[0].find(value)
        end = start + len(value)
        taken = bisect_right(ends, start)
        if (taken == len(starts) or starts[taken] >= end) and len(value) <= 4 * WORD_PART and any(fits(k, value) for k in range(len(KINDS))):
            found.append((None, start, end, value.lower(), around.patterns(start, end)))
    return found


def find_occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text and all ``occurrences`` in it."""
    def find(batches):
        names = ("kind", "start", "end", "value", "contexts")
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("value", pa.string()), ("contexts", pa.list_(pa.string()))]))
        for batch in batches:
            rows = [[dict(zip(names, f)) for f in occurrences(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(rows, kind)],
                                             ["doc_id", "text_key", "found"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(find, f"doc_id long, text_key long, found {OCCURRENCES}")


def trusted_contexts(occurrences: DataFrame, min_known: int = 3, min_confidence: float = 0.6) -> DataFrame:
    """(context, kind, confidence) of contexts that introduce one kind of data.

    Confidence is the share of known instances of the kind among all distinct
    tokens after the context; at least ``min_known`` must be known. Tokens
    after trusted contexts become known too, until a round adds none.
    """
    pairs = stored(occurrences.where("context != ''").select("context", "value").distinct(), "context-pairs")
    known = stored(occurrences.where("kind is not null").select("value", "kind").distinct(), "known-instances")
    totals = pairs.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= min_known)
    before, size = None, known.count()
    while size != before:
        hits = pairs.join(known, "value").groupBy("context", "kind").agg(F.count("*").alias("hits"))
        trusted = stored(hits.where(F.col("hits") >= min_known).join(totals, "context")
                         .withColumn("confidence", F.col("hits") / F.col("n")).where(F.col("confidence") >= min_confidence)
                         .groupBy("context").agg(F.max(F.struct("confidence", F.negative("kind").alias("order"), "kind")).alias("best"))
                         .select("context", "best.kind", "best.confidence"), "trusted-contexts")
        known = stored(known.union(pairs.join(trusted, "context").select("value", "kind")).distinct(), "known-instances")
        before, size = size, known.count()
    return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document: ``base`` (fixed forms), ``secrets``
    (long keys) and ``added`` (tokens in trusted patterns), as arrays of kind
    number, start and end in code points, end exclusive.

    One row per input row. Null texts count as empty. Rows that repeat a
    doc_id get the spans of their own text. Columns other than doc_id and text
    are not read. Words of more than 320 characters are never added.
    """
    rows = stored(find_occurrences(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    each = rows.select("row", F.inline("found")).select("*", F.explode("contexts").alias("context"))
    trusted = trusted_contexts(each.select("kind", "value", "context"))

    @F.pandas_udf("boolean")
    def usable(kind: pd.Series, value: pd.Series) -> pd.Series:
        return pd.Series([fits(k, v) for k, v in zip(kind, value)], dtype=bool)

    # Of several trusted patterns around a token the surest decides.
    named = each.where("kind is null").drop("kind").join(trusted, "context").where(usable("kind", "value"))
    named = named.groupBy("row", "start", "end").agg(F.max(F.struct("confidence", F.negative("kind").alias("order"), "kind")).alias("best"))
    added = named.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("best.kind", "start", "end"))).alias("added"))
    spans = lambda wanted: F.transform(F.filter("found", wanted), lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end")))
    nothing = F.slice(F.array(F.struct(F.lit(0).alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end"))), 1, 0)
    return rows.select("*", spans(lambda x: x.kind < SECRET).alias("base"), spans(lambda x: x.kind == SECRET).alias("secrets")).join(
        added, "row", "left").select("doc_id", "text_key", "base", "secrets", F.coalesce("added", nothing).alias("added"))


def redact_text(text: str | None, added) -> str | None:
    """The text with every span replaced by its kind, as in ``[EMAIL]``."""
    if text is None:
        return None
    spans = [(a, b, k) for k, a, b in fixed_spans(text) + secrets(text)]
    spans = sorted(spans + [(s["start"], s["end"], s["kind"]) for s in (added if added is not None else ())])
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out += [text[at:a], f"[{KINDS[kind].upper()}]"]
        at = max(at, b)
    return "".join(out) + text[at:] if out else text


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind; all columns stay,
    and n_chars follows the new text if there is such a column. Null texts
    stay null."""
    more = (find_personal_data(docs).where(F.size("added") > 0).dropDuplicates(["doc_id", "text_key"])
            .select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("added").alias("_added")))
    more = stored(more, "added-spans")

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, added: pd.Series) -> pd.Series:
        return pd.Series([redact_text(t, a) for t, a in zip(texts, added)], dtype=object)

    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    rows = docs.join(more, same, "left").withColumn("text", redacted("text", "_added"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return rows.select(docs.columns)
