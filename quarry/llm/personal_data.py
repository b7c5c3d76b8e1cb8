"""Personal data: fixed forms of identifiers, and further ones that are found by the words before them.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that a rule can check. They also
serve as seeds. The words that stand before seeds make lexical patterns. Other strings with digits, also in groups, that
follow the same words are scored on the graph of patterns and instances: a pattern is worth what share of
its instances is known, an instance is known if a good pattern precedes it anywhere, and known instances
count as seeds in the next iteration, until one adds no pattern. The graph stays distributed; only sums per pattern are exchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import Cover, Span, joined
from quarry.llm.storage import Scratch, small
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND = "found"
# A pattern counts from this share of known instances of one kind, and this many different ones, on.
PATTERN_SHARE, PATTERN_INSTANCES = 0.8, 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<!\S)\S*?[0-9]\S*")
# A number's groups hold digits, or the four letters of a bank; no further word or time is attached to them.
_GROUP = r"\(?[A-Z]{0,4}+[0-9][0-9A-Z().-]{0,30}+(?!\w|[:/@,]\w)"
_GROUPED = re.compile(rf"(?<![^\s(\[{{\"':=]){_GROUP}(?:[ \u00a0](?:[A-Z]{{4}}[ \u00a0]){{0,2}}+{_GROUP})++")
_TRIM = " \t\r\n.,;:!?\"'()[]{}<>|*%$&#"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, searched from each @ so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """All identifiers of a fixed form."""
    out = [("email", a, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            out.append(("phone", *match.span()))
    return out


def _before(text: str, start: int) -> str:
    """The word before a position, without case and digits; empty at the start of a text."""
    words = text[max(0, start - 60):start].split()
    return re.sub(r"[0-9]+", "0", words[-1].lower())[-40:] if words else ""


def _grouped(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring groups between known identifiers; one of over 64 characters is offered in pieces."""
    pieces, at = [], 0
    for _, a, b in sorted(known, key=lambda s: s[1]):
        if b > at:
            pieces += [text[at:a], "\0" * (b - max(a, at))]
            at = b
    text = "".join(pieces) + text[at:]
    for match in _GROUPED.finditer(text):
        start, end = match.span()
        while start < end:
            stop = end if end - start <= 64 else 1 + max(text.rfind(" ", start, start + 64), text.rfind("\u00a0", start, start + 64))
            word = text[start:stop].strip(_TRIM + "\u00a0")
            if " " in word or "\u00a0" in word:
                at = text.index(word, start)
                yield at, at + len(word)
            start = stop


def mentions(text: str, known: list[Span]) -> Iterator[tuple[str, int, int, bool]]:
    """Other strings with at least five digits: runs of groups, and single words. Longer ones than 64 characters come in pieces.

    The last value is whether a word begins such a run, and so is no further instance of what precedes both.
    """
    begun, cover = set(), Cover(known)
    for start, end in _grouped(text, known):
        if sum(c.isdigit() for c in text[start:end]) >= 5:
            begun.add(start)
            yield text[start:end], start, end, False
    for match in _CANDIDATE.finditer(text):
        for begin in range(match.start(), match.end(), 64):
            piece = text[begin:min(begin + 64, match.end())]
            word = piece.strip(_TRIM)
            if sum(c.isdigit() for c in word) >= 5:
                start = begin + piece.index(word)
                if not cover.overlaps(start, start + len(word)):
                    yield word, start, start + len(word), start in begun


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: its identifiers, and every seed or other mention with the word before it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                base = identifiers(text)
                seen = [{"kind": k, "word": text[a:b], "before": _before(text, a), "start": a, "end": b, "inner": False} for k, a, b in base]
                seen += [{"kind": None, "word": w, "before": _before(text, a), "start": a, "end": b, "inner": i} for w, a, b, i in mentions(text, base)]
                rows.append({"doc_id": name, **{f"n_{k}": sum(s[0] == k for s in base) for k in KINDS}, "base": joined(base, KINDS), "seen": seen})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    seen = pa.struct([("kind", pa.string()), ("word", pa.string()), ("before", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("inner", pa.bool_())])
    schema = pa.schema([("doc_id", pa.int64()), *[(f"n_{k}", pa.int64()) for k in KINDS], ("base", pa.string()), ("seen", pa.list_(seen))])
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, f"doc_id long, {counts}, base string, seen array<struct<kind string, word string, before string, start long, end long, inner boolean>>")


def discovered(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Words that good patterns mark as identifiers. A pattern once good stays so, which ends the search.

    ``pairs`` has the distinct (before, word, kind) of the corpus; kind is null unless the word is a seed. Those that are
    ``inner`` only begin longer ones, and don't count for a pattern.
    """
    known = patterns = None
    while True:
        graph = pairs if known is None else pairs.join(small(known), "word", "left").withColumn("kind", F.coalesce("kind", "as_kind")).drop("as_kind")
        by_kind = graph.where("not inner").groupBy("before", "kind").agg(F.count("*").alias("n"))
        best = by_kind.groupBy("before").agg(F.sum("n").alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top"))
        good = best.where((F.col("top.n") >= PATTERN_INSTANCES) & (F.col("top.n") >= PATTERN_SHARE * F.col("all")) & (F.col("before") != ""))
        good = good.select("before", F.col("top.kind").alias("as_kind"))
        new = scratch.keep(good if patterns is None else good.join(small(patterns), "before", "left_anti"))
        if known is not None and new.isEmpty():
            return known.select("word")
        patterns = new if patterns is None else scratch.keep(patterns.unionByName(new))
        known = scratch.keep(pairs.where("kind is null").join(small(patterns), "before").groupBy("word").agg(F.min("as_kind").alias("as_kind")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers in every whole text: one row per row of ``docs``, which needs doc_id and text.

    Returns doc_id, the number of each kind of KINDS, base_sha256 (digest of their joined spans) and spans:
    those and the further ones, of kind FOUND. A null text counts as empty and has no spans. Repeated ids
    and rows stay apart. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    rows = scratch.keep(_scan(docs).withColumn("row", F.monotonically_increasing_id()))
    seen = rows.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    pairs = scratch.keep(seen.groupBy("before", "word", "kind").agg(F.min("inner").alias("inner")))
    found = scratch.keep(discovered(pairs, scratch))
    more = (seen.where("kind is null").join(small(found), "word").groupBy("row")
            .agg(F.collect_list(F.struct("start", "end")).alias("more")))  # of one text
    merged = F.udf(_merged, "string", useArrow=False)
    counts = [f"n_{k}" for k in KINDS]
    return (rows.select("row", "doc_id", *counts, "base").join(scratch.keep(more), "row", "left")
            .select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), merged("base", "more").alias("spans")))


def _merged(base: str, more: list | None) -> str:
    if not more:
        return base
    spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in base.split(",") if s)]
    end = 0
    for m in sorted(more, key=lambda m: (m["start"], -m["end"])):
        if m["end"] > end:  # else it's part of a longer one
            spans.append((FOUND, m["start"], end := m["end"]))
    return joined(spans, (*KINDS, FOUND))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
