"""Repeated bytes, periodic runs and collocations against brute-force versions on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trackshape.llm import words
from trackshape.llm.periodic_runs import collapse_runs, find_runs, periodic_runs
from trackshape.llm.phrases import collocations
from trackshape.llm.repeated_bytes import remove_repeated_bytes


def repeated_spans(texts, size):
    data = [(t or "").encode() for t in texts]
    places = {}
    for d, b in enumerate(data):
        for s in range(len(b) - size + 1):
            places.setdefault(b[s : s + size], []).append((d, s))
    covered = [bytearray(len(b)) for b in data]
    for same in places.values():
        for d, s in same if len(same) > 1 else ():
            covered[d][s : s + size] = b"\1" * size
    return [[m.span() for m in re.finditer(b"\1+", c)] for c in covered]


@pytest.mark.parametrize("size", [100, 400])
def test_repeated_bytes_equal_brute_force(spark, size):
    r = random.Random(size)

    def prose(n):
        return " ".join(r.choice(["the", "of", "añd", "x", "lorem", "日本", f"q{r.randrange(500)}"]) for _ in range(n))

    source = prose(600)
    texts = [None, "", "a" * (size + 3), "a" * (size - 1), "ab" * size, "a line of text\n" * 40, "same" + source[:900], "same" + source[:900]]
    for _ in range(30):
        places = [r.randrange(len(source) - 2 * size) for _ in range(r.randrange(1, 4))]
        texts.append("".join(prose(r.randrange(60)) + source[a : a + r.randrange(size // 2, 2 * size)] for a in places))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string").repartition(3)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs, size).collect()}
    for i, spans in enumerate(repeated_spans(texts, size)):
        assert [tuple(s) for s in got[i]["spans"]] == spans
        data = (texts[i] or "").encode()
        assert bytes(got[i]["kept"]) == b"".join(data[a:b] for a, b in zip([0, *[e for _, e in spans]], [*[s for s, _ in spans], len(data)]))


def test_repeated_rows_are_copies_of_each_other(spark):
    text = " ".join(str(i) for i in range(200))
    rows = remove_repeated_bytes(spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 5)]
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def runs_of(text, least):
    """Every maximal stretch by trying all periods, smallest first."""
    found = {}
    for q in range(1, len(text) // 2 + 1):
        i = 0
        while i + q < len(text):
            j = i
            while j + q < len(text) and text[j] == text[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_brute_force():
    r = random.Random(7)

    def text():
        out, letters = [], r.randrange(1, 5)
        for _ in range(r.randrange(8)):
            unit = [r.randrange(letters) for _ in range(r.randrange(1, 25))]
            out += unit * r.choice([1, 1, 2, 3, 6])
            a = r.randrange(len(out))
            out += out[a : a + r.randrange(60)]
        return out

    for least in [12] * 200 + [2, 5, 20] * 40:
        texts = [text() for _ in range(3)]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        start, length, period = find_runs(words.mix(np.array(sum(texts, []), np.uint64)), bounds, least)
        want = [(bounds[i] + a, n, q) for i, t in enumerate(texts) for a, n, q in runs_of(t, least)]
        assert sorted(zip(start, length, period)) == sorted(want)


def test_runs_in_long_periodic_texts():
    for text, want in [("a " * 100_000, [(0, 100_000, 1)]), (" ".join(str(i % 7919) for i in range(50_000)), [(0, 50_000, 7919)])]:
        block = next(words.blocks(pa.array([text]), fold_case=False))
        assert list(zip(*find_runs(block.hashes(), block.bounds))) == want


def test_collapsed_texts(spark):
    # The second text says "no yes" six times; made up for the test.
    texts = [None, "well " + "no yes " * 6 + "end", "", "a\tb"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, runs string").select("id", "text")
    found = docs.withColumn("runs", periodic_runs("text")).withColumn("collapsed", collapse_runs("text", "runs")).orderBy("id").collect()
    assert [[tuple(x) for x in r["runs"]] for r in found] == [[], [(1, 12, 2)], [], []]
    assert [r["collapsed"] for r in found] == ["", "well no yes end", "", "a b"]


def best_phrases(rows, least, best):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(found)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= often[p[i:j]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "best", "group"), [(5, 2000, 1_000_000), (3, 20, 40)])
def test_collocations_equal_brute_force(spark, least, best, group):
    # Small groups make the commonest prefixes split by their next words.
    r = random.Random(least)
    vocabulary = ["A", "the", "of", "é", "x1", "Lorem", "日本", "n-n", "zz", "q", "new york city is big", "of the"]
    rows = [(r.choice(["en", "de", None]), "".join(r.choice(vocabulary) + r.choice([" ", " ", "  ", "\t", ", ", ". ", "\n"]) for _ in range(r.randrange(60)))) for _ in range(150)]
    rows += [("en", None), (None, "")]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    assert sorted(tuple(x) for x in collocations(docs, least, best, group).collect()) == best_phrases(rows, least, best)
    assert collocations(docs.limit(0)).count() == 0
