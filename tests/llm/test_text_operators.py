"""Operators on texts against brute-force versions over small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from feedlens.llm.jaccard_join import jaccard_components
from feedlens.llm.line_spread import drop_widespread_lines
from feedlens.llm.paragraph_repeats import repeated_paragraphs, repeated_text
from feedlens.llm.phrase_index import contamination, proximity_matches
from feedlens.llm.repeated_spans import repeated_spans

SCHEMA = "doc_id long, text string, source string, component long, words string"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unique texts, exact and near copies, nulls, empty, short, very long and repetitive ones."""
    rng = random.Random(3)
    base = [sentence(rng, 120) for _ in range(12)]
    made = [*base, base[0], base[0], base[1].upper(), None, None, "", " \n\t ", "one", "one", "two words", "é" * 500, "ab" * 900, sentence(rng, 30000)]
    for k in range(60):  # a chain and a cluster of edited copies
        words = base[2].split()
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = f"edit{k}"
        made.append(" ".join(words))
    made.append(base[3][:300] + "\n" + base[4] + "\n" + base[5][:250])
    made.append(sentence(rng, 60) + " " + base[6] + " " + sentence(rng, 60))
    return list(enumerate(made, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like the operators' own, which have to be ignored or kept as they are.
    return spark.createDataFrame([(i, t, f"s{i % 7}", -1, "x") for i, t in texts], SCHEMA)


def shingles(text, width=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


def linked(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b)


def test_jaccard_components_match_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and linked(sets[a], sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert got == {i: (len(sets[i]), part[i]) for i in sets}
    assert len(set(part.values())) < len(part) - 30


def test_repeated_spans_match_every_window(docs, texts):
    length, raw = 100, {i: (t or "").encode() for i, t in texts}
    seen = Counter(t[k : k + length] for t in raw.values() for k in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeated_spans(docs, length, 32).collect()}
    for i, t in raw.items():
        marks = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                marks[k : k + length] = b"\1" * length
        runs = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(marks))]
        kept = bytes(b for b, m in zip(t, marks, strict=True) if not m)
        assert [(r.start, r.end) for r in got[i].removed] == runs
        assert (got[i].n_bytes, got[i].kept_sha256) == (len(t), hashlib.sha256(kept).hexdigest())


def test_repeated_paragraphs_match_all_pairs(docs, texts):
    lines = []
    for i, t in texts:
        start = 0
        for line in (t or "").encode().split(b"\n"):
            if len(line.split()) >= 10:
                lines.append(((i, start), shingles(line.decode())))
            start += len(line) + 1
    expected = {p for k, (a, x) in enumerate(lines) for b, y in lines[:k] if linked(x, y) for p in (a, b)}
    found = repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.start) for r in found} == expected
    firsts = Counter(r.cluster_id for r in found if not r.removed)
    assert set(firsts.values()) == {1} and set(firsts) == {r.cluster_id for r in found}


def test_short_paragraphs_are_compared(spark):
    rng = random.Random(10)
    lines = [sentence(rng, n) for n in (10, 14, 29)]
    near = " ".join(lines[2].split()[:-1] + ["other"])
    rows = [(k, f"{sentence(rng, 35)}\n{line}\n{sentence(rng, 35)}") for k, line in enumerate([*lines, *lines, near])]
    found = repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, rows[r.doc_id][1][r.start : r.end].strip(), r.removed) for r in found} == {(k, t.split("\n")[1], k > 2) for k, t in rows}


def test_passage_inside_a_paragraph_is_found(docs, texts):
    found = {r.doc_id for r in repeated_text(docs).collect()}
    assert texts[-1][0] in found and 7 in found  # the pasted passage and its origin
    assert not found & {8, 9, 10, 11, 12}  # texts that occur once


def test_shared_passage_is_reported_whole(spark):
    rng = random.Random(8)
    rows, shared = [], {50: 0, 63: 0, 200: 0}
    for n in shared:
        shared[n] = sentence(rng, n)
        rows += [(len(rows) + k, f"{sentence(rng, 300)} {shared[n]} {sentence(rng, 300)}") for k in range(3)]
    found = repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {(i, shared[n], n, i % 3 > 0) for i, n in enumerate(n for n in shared for _ in range(3))}
    assert {(r.doc_id, rows[r.doc_id][1][r.start : r.end], r.n_words, r.removed) for r in found} == expected
    assert len(found) == 9 and len({r.cluster_id for r in found}) == 3


def test_text_that_repeats_itself_gives_few_ranges(spark):
    phrase = "one two three four five six seven"
    rows = [(1, " ".join(["same"] * 3000)), (2, " ".join([phrase] * 400)), (3, "apart " * 20)]
    found = repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()
    assert {r.doc_id for r in found} == {1, 2} and len(found) == 2
    assert {r.doc_id: (r.n_words, r.end) for r in found} == {1: (2999, len(rows[0][1])), 2: (2793, len(rows[1][1]))}


def test_passage_shared_by_kept_paragraphs_stays_once(spark):
    rng = random.Random(9)
    shared = sentence(rng, 60)
    one, two = (f"{sentence(rng, 80)} {shared} {sentence(rng, 80)}" for _ in range(2))
    rows = [(1, one), (2, one), (3, f"{sentence(rng, 40)}\n{two}"), (4, two)]
    left = dict(rows)
    for r in sorted(repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=lambda r: -r.start):
        if r.removed:
            left[r.doc_id] = left[r.doc_id][: r.start] + left[r.doc_id][r.end :]
    assert left == {1: one, 2: "", 3: rows[2][1].replace(shared, ""), 4: ""}


def test_contamination_matches_every_window(spark, docs, texts):
    items = [(1, " ".join(texts[7][1].split()[20:45])), (2, "one"), (3, None), (4, ""), (5, "B1 never seen in this order a2 c3 d4 e5 f6 g7"), (1, "two-words")]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda t: word.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {(str(i), tuple(w[k : k + 10])) for i, t in items if (w := split(t)) for k in range(max(1, len(w) - 9))}
    got = {r.doc_id: r for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, t in texts:
        words, hit, names = split(t), set(), set()
        for name, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids, got[i].contaminated) == (len(words), len(hit), sorted(names), bool(hit))
    near = proximity_matches(docs, spark.createDataFrame(items[:1], "item_id long, text string")).collect()
    assert 8 in {r.doc_id for r in near}


def test_widespread_lines_go_but_copied_documents_stay(spark):
    rng = random.Random(5)
    rows = [(k, f"{sentence(rng, 40)}\n shared footer line \n{sentence(rng, 20)}", f"s{k % 12}") for k in range(24)]
    rows += [(100 + k, "a copied text", f"s{k}") for k in range(12)] + [(200, None, None), (201, "", "s1"), (202, "rare\nrare", "s2")]
    got = {r.doc_id: r for r in drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10).collect()}
    assert all(got[k].text == "\n".join(rows[k][1].split("\n")[::2]) and got[k].n_removed == 1 for k in range(24))
    assert all(got[i].text == t and got[i].n_removed == 0 for i, t, _ in rows[24:])


def test_widespread_lines_go_from_short_pages_and_copies(spark):
    rng = random.Random(11)
    footer, article = "a shared footer that is longer than the page", [sentence(rng, 20) for _ in range(4)]
    pages = [f"page {k}" for k in range(24)] + ["\n".join(article)] * 12 + ["\n".join([*article, f"site {k}"]) for k in range(12)]
    rows = [(k, f"{page}\n{footer}" if k < 30 else page, f"s{k % 12}") for k, page in enumerate(pages)]
    got = drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(pages))


def test_line_ends_make_no_difference(spark):
    rng = random.Random(12)
    pages = [f"{sentence(rng, 20)}\n\nfooter of all sites\n{sentence(rng, 5)}" for _ in range(24)]
    rows = [(k, page.replace("\n", "\r\n") if k % 2 else page, f"s{k % 12}") for k, page in enumerate(pages)]
    got = {r.doc_id: r for r in drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10).collect()}
    assert [got[k].text.replace("\r", "") for k in range(24)] == [page.replace("footer of all sites\n", "") for page in pages]


def test_chance_repeats_on_large_sites_stay(spark):
    rows = [(k, f"text {k}\n" + ("The." if k < 12 else "footer" if k % 50 < 12 else "end"), f"s{k % 12}") for k in range(6000)]
    rows = [(k, t.replace("end", f"end {k}"), s) for k, t, s in rows]
    got = drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10).collect()
    assert {r.doc_id: r.text for r in got} == {k: t.replace("\nfooter", "") for k, t, _ in rows}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for result in (jaccard_components(none), repeated_spans(none), repeated_text(none), drop_widespread_lines(none), contamination(none, items)):
        assert result.count() == 0
    assert not any(r.contaminated for r in contamination(docs, items.where("false")).collect())
