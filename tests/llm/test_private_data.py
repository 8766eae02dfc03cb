"""Personal data: fixed patterns against their definitions, learned spans, masking.

All names, addresses and numbers here are made up for the tests.
"""

import random
import re

from corpora import ODD_TEXTS, prose, table

from parcelcap.llm.private_data import KINDS, known_spans, mask_private_data, passes_luhn, private_spans

PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(re.sub(r"\D", "", s)) <= 19 and passes_luhn(re.sub(r"\D", "", s))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
]


def plain_spans(text):
    found = [(k, *m.span()) for k, (pattern, good) in enumerate(PLAIN) for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(found, key=lambda s: (s[1], s[0], s[2]))


def test_luhn():
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")


def test_spans_equal_the_patterns():
    draw = random.Random(5)
    samples = ["a.b@c-d.example", "@", "x@y", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.4", "4539 5787-6362 1486", "+1 (499) 555-6503", "+44", "..", "a+b%c@d.e.f@g.h", "9", " ", "-", "+", "é", "(", "45395787636214860"]
    for _ in range(4000):
        text = "".join(draw.choices(samples, k=draw.randrange(1, 12)))
        assert known_spans(text) == plain_spans(text), text


def test_very_long_runs_end_quickly():
    for text in ["1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "a@" * 100_000, "+1" * 100_000, "1 " * 100_000]:
        known_spans(text)


def numbered(seed):
    return f"{random.Random(seed).randrange(10**9, 10**10)}"


def test_context_finds_numbers_without_country_code(spark):
    called = [(i, f"{prose(i, 5)} please call +1 {numbered(i)} today {prose(i + 1, 5)}") for i in range(20)]
    hidden = "at noon please call 555 010 7788 today or write"
    ordered = [(50 + i, f"{prose(i, 4)} order number {numbered(900 + i)} shipped") for i in range(20)]
    rows = [*called, (40, hidden), *ordered, *((100 + i, t) for i, t in enumerate(ODD_TEXTS))]
    found = {r.id: r for r in private_spans(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert [(s.kind, s.start, s.end) for s in found[i].known] == plain_spans(text or "")
    start = hidden.index("555")
    assert [(KINDS[s.kind], s.start, s.end) for s in found[40].spans] == [("phone", start, start + 12)]
    assert not any(found[i].spans for i, _ in ordered)


def test_context_finds_numbers_where_many_are_unseen(spark):
    called = [(i, f"{prose(i, 5)} please call +1 {numbered(i)} today {prose(i + 1, 5)}") for i in range(15)]
    hidden = [(100 + i, f"{prose(i, 5)} please call {numbered(100 + i)} today {prose(i + 1, 5)}") for i in range(15)]
    # "number _ today" surrounds phones and orders; the orders' other pattern tells them apart.
    mixed = [(200 + i, f"{prose(i, 4)} phone number +1 {numbered(i)} today") for i in range(6)]
    ordered = [(300 + i, f"{prose(i, 4)} order number {numbered(300 + i)} today") for i in range(40)]
    found = {r.id: r.spans for r in private_spans(table(spark, [*called, *hidden, *mixed, *ordered])).collect()}
    for i, text in hidden:
        start = text.index(numbered(i))
        assert [(KINDS[s.kind], s.start, s.end) for s in found[i]] == [("phone", start, start + 10)]
    assert not any(found[i] for i, _ in ordered)


def test_long_chains_of_patterns_are_followed_to_their_end(spark):
    # Each word surrounds twelve numbers, nine of which the word before it surrounds too; only the first nine have a country code.
    words = ["call", "dial", "ring", "phone", "reach", "text"]
    pairs = [(word, 3 * step + i) for step, word in enumerate(words) for i in range(12)]
    rows = [(i, f"{prose(i, 5)} please {word} {'+1 ' * (n < 9)}{numbered(n)}") for i, (word, n) in enumerate(pairs)]
    found = {r.id: r.spans for r in private_spans(table(spark, rows)).collect()}
    assert [i for i, _ in rows if len(found[i]) != 1] == []


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "write to jo@mail.example now"), (2, None), (3, "nothing"), (None, "host 10.0.0.1"), (1, "write to jo@mail.example now")]
    given = table(spark, rows)
    got = mask_private_data(given)
    assert got.columns == given.columns
    texts = sorted(str(r.text) for r in got.collect())
    assert texts == sorted(["write to <email> now", "None", "nothing", "host <ip>", "write to <email> now"])
    assert mask_private_data(table(spark, [])).count() == 0
