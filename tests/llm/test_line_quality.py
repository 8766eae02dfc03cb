"""Quality counts against plain counting, and the model on held-out documents."""

import re
from collections import Counter

from corpora import ODD_TEXTS, prose, table

from parcelcap.llm.line_quality import fit_line_model, judge_documents, judged, keep_good_documents, line_model


def junk(seed, words):
    return "\n".join(" | ".join(f"{w}***" for w in prose(seed + i, 12).split()) for i in range(words // 12))


def clean(seed, words):
    return "\n".join(prose(seed * 100 + i, 15) + "." for i in range(words // 15))


TRAINING = [(i, clean(i, 120) if i % 2 else junk(i, 120)) for i in range(40)]
ROWS = [*((100 + i, t) for i, t in enumerate(ODD_TEXTS)), (200, clean(77, 300)), (201, junk(78, 300)), (202, "same words here again " * 40), (203, clean(3, 60) + "\n" + clean(3, 60))]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:], strict=False)) if grams[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_counting():
    model = fit_line_model([t for _, t in TRAINING], [i % 2 for i, _ in TRAINING])
    for _, text in ROWS:
        got = judged(text, model)
        words, *_, again = plain = plain_counts(text)
        assert got[:5] == plain
        assert got[5] == (words < 50 or 100 * again > 50 * words)
        assert not (got[5] and got[6])


def test_model_tells_unseen_junk_from_prose(spark):
    labels = spark.createDataFrame([*((i, i % 2) for i, _ in TRAINING), (200, None)], "doc_id long, quality int")
    given = table(spark, TRAINING + ROWS)
    model = line_model(given, labels)
    kept = {r.doc_id: r.kept for r in judge_documents(given, model).collect()}
    assert kept[200] and not kept[201] and not kept[202]
    assert all(kept[i] == bool(i % 2) for i, _ in TRAINING)
    staying = keep_good_documents(given, model)
    assert staying.columns == given.columns
    assert {r.doc_id for r in staying.collect()} == {i for i, keep in kept.items() if keep}


def test_without_labels_every_line_counts_as_content(spark):
    model = line_model(table(spark, []), spark.createDataFrame([], "doc_id long, quality int"))
    assert judged(clean(5, 300), model)[-1]
    assert judge_documents(table(spark, []), model).count() == 0
