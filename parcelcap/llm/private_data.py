"""Personal data in text: fixed patterns, then identifiers learned from context.

Four kinds are found by pattern: email addresses, IPv4 addresses, payment
cards (Luhn check) and international phone numbers. They seed the second step,
which looks at other identifier-like strings, such as a phone number without
a country code. The words around an identifier are its lexical patterns. Spark
scores the graph of patterns and identifiers in rounds: a pattern is trusted
for a kind if it surrounds enough distinct identifiers of that kind and hardly
any that speak against it. Those of another kind, or that cannot be of this one,
do. One of unknown kind does only as far as its other patterns point elsewhere,
so a pattern may surround any number of identifiers that are yet to be found. An
identifier that fits a trusted pattern joins the kind and supports further
patterns in the next round. The last round is the one that adds no identifier.

A null text counts as empty. Offsets are code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcap.llm.tables import pieces, row_marks, saved, text_or_empty

KINDS = ("email", "ip", "card", "phone")
#: The least number of distinct identifiers of a kind that a trusted pattern
#: surrounds, and the least share of them among these and those
#: that speak against the pattern.
LEAST_SUPPORT = 5
LEAST_TRUST = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Every address, card and phone number lies inside one such stretch.
_NUMBERS = re.compile(r"\+?[0-9][ ().0-9-]*")
# A match can only start where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAILBOX = re.compile(r"[^\s@<>()\[\],;:]+@[^\s@<>()\[\],;:]+")
_WORD = re.compile(r"\w+")
#: Characters looked at on either side of an identifier for its pattern words.
_AROUND = 60

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    """True if the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield 0, start, end
        at = text.find("@", max(at + 1, end))


def known_spans(text: str) -> list[Span]:
    """(kind, start, end) of every match of the fixed patterns."""
    spans = list(_emails(text))
    for part in _NUMBERS.finditer(text):
        start, end = part.span()
        if end - start < 7:
            continue
        spans += [(1, *m.span()) for m in _IP.finditer(text, start, end) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))]
        for match in _CARD.finditer(text, start, end):
            digits = _digits(match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text, start, end) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], s[0], s[2]))


def possible_spans(text: str, known: list[Span]) -> list[tuple[int, int, list[int]]]:
    """(start, end, kinds it could be) of other identifier-like strings."""
    found = []
    for part in _NUMBERS.finditer(text):
        start, end = part.start(), part.start() + len(part[0].rstrip(" ().-"))
        digits = _digits(text[start:end])
        if not 7 <= len(digits) <= 19 or text[end : end + 1].isalnum() or (start and text[start - 1].isalnum()):
            continue
        kinds = [1] * (text.count(".", start, end) == 3) + [2] * (len(digits) >= 12) + [3] * (len(digits) <= 15)
        found.append((start, end, kinds))
    if "@" in text:
        found += [(m.start(), m.end(), [0]) for m in _MAILBOX.finditer(text)]
    return [s for s in found if not any(a < s[1] and s[0] < b for _, a, b in known)]


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """Two words before, and the word before with the word after."""
    before = [w.lower() for w in _WORD.findall(text[max(0, start - _AROUND) : start])[-2:]]
    after = [w.lower() for w in _WORD.findall(text[end : end + _AROUND])[:1]]
    pairs = [" ".join(before) + " _"] if len(before) == 2 else []
    return pairs + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


_SPAN = "kind: int, start: long, end: long, value: string, kinds: array<int>, patterns: array<string>"


def _read(text: str) -> list[dict]:
    known = known_spans(text)
    spans = [(kind, a, b, [kind]) for kind, a, b in known]
    spans += [(None, a, b, kinds) for a, b, kinds in possible_spans(text, known)]
    return [
        {
            "kind": kind, "start": a, "end": b, "kinds": kinds,
            "value": text[a:b].lower() if 0 in kinds else _digits(text[a:b]), "patterns": patterns_around(text, a, b),
        }
        for kind, a, b, kinds in spans
    ]


def identifier_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, mark, submark, spans) of every row: known and merely possible identifiers with their patterns."""
    shape = pa.list_(pa.struct([
        ("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
        ("kinds", pa.list_(pa.int32())), ("patterns", pa.list_(pa.string())),
    ]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            spans = pa.array([_read(x.as_py()) for x in batch.column(3)], shape)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], spans], ["id", "mark", "submark", "spans"])

    text = text_or_empty(documents, text_column)
    given = documents.select(documents[id_column].alias("id"), *row_marks(documents[id_column], text), text.alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {kind}, mark long, submark int, spans array<struct<{_SPAN}>>")


def _trusted_patterns(links: DataFrame, members: DataFrame, support: int, trust: float) -> DataFrame:
    """(pattern, kind) of trusted patterns, given (pattern, value, kinds it could be) and (value, kind) of the known ones."""
    known = members.groupBy("value").agg(F.collect_set("kind").alias("known"))
    each = saved(links.join(known, "value", "left"), "pattern-members")
    sums = [F.count(F.lit(1)).alias("surrounded")]
    for kind in range(len(KINDS)):
        held = F.coalesce(F.array_contains("known", F.lit(kind)), F.lit(False))
        other = ~held & (F.col("known").isNotNull() | ~F.array_contains("kinds", F.lit(kind)))
        sums += [F.count_if(held).alias(f"held{kind}"), F.count_if(other).alias(f"other{kind}")]
    by_kind = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(f"held{k}").alias("held"), F.col(f"other{k}").alias("other")) for k in range(len(KINDS))))
    scored = each.groupBy("pattern").agg(*sums).where(F.col("surrounded") >= support).select("pattern", "surrounded", F.inline(by_kind))
    fits = (F.col("held") >= support) & (F.col("held") >= trust * (F.col("held") + F.col("other")))
    # Many identifiers and hardly one of the kind: this pattern belongs to something else.
    elsewhere = ~fits & (F.col("held") < (1 - trust) * F.col("surrounded"))
    scored = saved(scored.select("pattern", "kind", "held", "other", fits.alias("fits"), elsewhere.alias("elsewhere")), "pattern-scores")
    if scored.where("fits").isEmpty():
        return scored.where("fits").select("pattern", "kind")
    unknown = each.where("known is null").select("pattern", "value", F.explode("kinds").alias("kind"))
    judged = unknown.join(scored.where("fits or elsewhere").select("pattern", "kind", "fits", "elsewhere"), ["pattern", "kind"])
    weighed = judged.groupBy("value", "kind").agg(
        F.collect_list(F.when(F.col("fits"), F.col("pattern"))).alias("fitting"), F.count_if("elsewhere").alias("against")
    ).where("against > 0 and size(fitting) > 0")
    # The share of an identifier's other patterns that point elsewhere.
    doubt = weighed.select(
        F.explode("fitting").alias("pattern"), "kind", (F.col("against") / (F.col("against") + F.size("fitting") - 1)).alias("doubt")
    ).groupBy("pattern", "kind").agg(F.sum("doubt").alias("doubt"))
    against = F.col("other") + F.coalesce("doubt", F.lit(0.0))
    return scored.where("fits").join(doubt, ["pattern", "kind"], "left").where(F.col("held") >= trust * (F.col("held") + against)).select("pattern", "kind")


def learned_identifiers(spans: DataFrame, support: int = LEAST_SUPPORT, trust: float = LEAST_TRUST) -> DataFrame:
    """(value, kind) of identifiers that trusted patterns add to the known ones.

    ``spans`` has one identifier a row. Copies of a text count once, since
    patterns and identifiers are linked by distinct value.
    """
    found = saved(
        spans.select(F.explode("patterns").alias("pattern"), "value", "kind", "kinds").distinct(), "pattern-links"
    )
    links = found.groupBy("pattern", "value").agg(F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"))
    seeds = found.where("kind is not null").select("value", "kind").distinct()
    unknown = found.where("kind is null").select("pattern", "value", "kinds")
    learned = seeds.limit(0)
    while True:
        trusted = _trusted_patterns(links, seeds.unionByName(learned).distinct(), support, trust)
        fitting = unknown.join(trusted, "pattern").where(F.array_contains("kinds", F.col("kind")))
        added = saved(fitting.groupBy("value").agg(F.min("kind").alias("kind")).join(learned, "value", "left_anti"), "learned-identifiers")
        if added.isEmpty():
            return learned
        learned = learned.unionByName(added)


def private_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, mark, submark, known, spans) of every row; both are arrays of
    (start, kind, end) in text order, and ``spans`` adds the learned ones."""
    found = saved(identifier_spans(documents, id_column, text_column), "identifiers")
    each = found.select("mark", "submark", F.explode("spans").alias("span")).select("mark", "submark", "span.*")
    learned = learned_identifiers(each)
    place = F.struct("start", "kind", "end")
    added = (
        each.where("kind is null").drop("kind").join(learned, "value").where(F.array_contains("kinds", F.col("kind")))
        .groupBy("mark", "submark").agg(F.collect_set(place).alias("added"))
    )
    known = F.transform(F.filter("spans", lambda s: s["kind"].isNotNull()), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return found.join(added, ["mark", "submark"], "left").select(
        "id", "mark", "submark", known.alias("known"),
        F.array_sort(F.concat(known, F.coalesce("added", F.array().cast("array<struct<start:long,kind:int,end:long>>")))).alias("spans"),
    )


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: str, spans: list[dict]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{KINDS[span['kind']]}>"]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]


def mask_private_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with personal data masked in the text; null texts stay null.

    Only rows with something to mask take a shuffle by row; equal rows share
    one set of spans.
    """
    spans = private_spans(documents, id_column, text_column).where(F.size("spans") > 0)
    spans = spans.select("mark", "submark", "spans").dropDuplicates(["mark", "submark"])
    whole = F.struct(*(documents[name] for name in documents.columns)).alias("row")
    text = text_or_empty(documents, text_column)
    marked = documents.select(whole, text.alias("text"), *row_marks(documents[id_column], text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [masked(t.as_py(), s.as_py() or []) for t, s in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "masked"])

    joined = marked.join(spans, ["mark", "submark"], "left").select("row", "text", "spans")
    done = joined.mapInArrow(run, f"row {joined.schema['row'].dataType.simpleString()}, masked string")
    new = F.when(F.col("row")[text_column].isNotNull(), F.col("masked")).alias(text_column)
    return done.select(*(new if name == text_column else F.col("row")[name].alias(name) for name in documents.columns))
