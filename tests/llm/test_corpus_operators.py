"""The corpus operators on small made-up rows: brute-force comparisons, round trips and odd rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trackshape.llm import chat_format, components, decontamination, mixing, near_duplicates, personal_data, quality_classifier
from trackshape.llm import quality_rules, queries, repeated_passages, token_rollup, toxicity, words

WORD = r"[^\x20\x09-\x0D]+"


def prose(seed, n, vocabulary=3000):
    """Made-up sentences of numbered words."""
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary):x}z" + ("." if i % 9 == 8 else "") for i in range(n))


def documents(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, class string, n int")


def test_words_match_a_regular_expression():
    texts = ["a B\tc", None, "", "  É é\n", "x" * 300_000 + " y", "\x0bend"]
    found = []
    for block in words.blocks(pa.array(texts)):
        for i, j in zip(block.bounds[:-1], block.bounds[1:]):
            found.append([block.data[a:b].tobytes().decode() for a, b in zip(block.starts[i:j], block.ends[i:j])])
    assert found == [re.findall(WORD, t or "") for t in texts]


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(i, 40 + 17 * i) for i in range(6)]
    texts = [None, "", " \n", "one two", "ONE two", "a b c d e", *base]
    for i, text in enumerate(base):
        for k in range(8):
            edited = text.split()
            for _ in range(k):
                edited[random.Random(f"{i}{k}{_}").randrange(len(edited))] = f"new{k}{_}"
            texts.append(" ".join(edited))
    sets = []
    for t in texts:
        w = re.findall(WORD, (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    got = {r[0]: r[1:] for r in near_duplicates.link_near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_duplicates.link_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a bigint, b bigint")
    got = dict(map(tuple, components.components(links).collect()))
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_toxicity_finds_held_out_texts():
    # Made-up insults among made-up words.
    rows = [(prose(i, 60) + (f" you {('zub', 'grok')[i % 2]} head" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(900)]
    model = toxicity.fit_toxicity(rows[:600])
    scores = toxicity.score_texts(pa.array([t for t, _ in rows[600:]]), model)
    assert np.mean((scores >= 0.7) == [y for _, y in rows[600:]]) > 0.97
    assert len(toxicity.score_texts(pa.array(["", None]), model)) == 2
    assert toxicity.score_texts(pa.array(["any"]), toxicity.fit_toxicity([]))[0] == 0.5


def test_quality_classifier_finds_held_out_texts():
    rows = [(prose(i, 50).replace(" ", "### " if i % 4 == 0 else " "), int(i % 4 != 0)) for i in range(600)]
    model = quality_classifier.fit_quality(rows[:400])
    scores = quality_classifier.score_texts(pa.array([t for t, _ in rows[400:]]), model)
    assert np.mean((scores >= 0.5) == [y for _, y in rows[400:]]) > 0.97
    assert np.isfinite(quality_classifier.score_texts(pa.array(["", None, "a"]), model)).all()


def test_budget_is_filled_exactly_where_a_sum_exists():
    r = random.Random(3)
    for _ in range(40):
        sizes = r.sample(range(1, 40), 5)
        counts = [r.randrange(1, 4) for _ in sizes]
        total = sum(s * c for s, c in zip(sizes, counts))
        budget = r.randrange(total)
        taken = mixing.fill_budget(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert budget - max(sizes) < sum(s * t for s, t in zip(sizes, taken)) <= budget


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, prose(i, 20 + i % 50), (None, "a", "b", "ü")[i % 4]) for i in range(400)] + [(1000, None, "a"), (1, "again", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(docs, "size").cache()
    sums = mixed.groupBy("source").agg(F.first("target"), F.sum(F.col("times") * F.col("size")), F.sum("size"), F.max("times")).collect()
    assert mixed.count() == 402 and len(sums) == 4
    assert all(abs(taken - target) <= 2 and target <= 2 * size and most <= 2 for _, target, taken, size, most in sums)
    assert sorted(mixed.select("doc_id", "times").collect()) == sorted(mixing.mix_sources(docs, "size").select("doc_id", "times").collect())
    assert mixing.mix_sources(docs.limit(0), "size").count() == 0


def test_least_edits_equal_dynamic_programming():
    r = random.Random(5)
    for _ in range(60):
        item, text = ("".join(r.choices("abc", k=k)) for k in (r.randrange(1, 12), r.randrange(0, 25)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            above, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (c != d)))
        assert decontamination.least_edits(item, text)[0] == min(row)


def test_leaks_with_edits_are_found(spark):
    items = [prose(100 + i, 30) for i in range(5)]
    edited = items[1].replace("w", "v", 3).upper()
    texts = [prose(1, 200) + " " + items[0] + " " + prose(2, 50), f"{prose(3, 9)} {edited}", prose(4, 300), None, "", items[2][:60]]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (None, items[3])], "item_id bigint, text string")
    docs = documents(spark, texts)
    got = docs.select("doc_id", F.inline(decontamination.leaked_items(docs, bench))).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in got] == [(0, 0, 0), (1, 1, 3)]
    assert docs.select(F.size(decontamination.leaked_items(docs, bench.limit(0))).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_short_items_are_found_as_whole_words(spark):
    bench = spark.createDataFrame([(1, "What is 2 plus 2?"), (2, "Yes"), (3, "?!")], "item_id bigint, text string")
    texts = ["Quiz: what is 2 plus 2? Four.", "somewhat is 2 plus 2", "what is 2 plus 22", "yes", "oh yes"]
    docs = documents(spark, texts)
    got = docs.select("doc_id", F.inline(decontamination.leaked_items(docs, bench))).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in got] == [(0, 1, 0), (3, 2, 0)]


# Made-up addresses and numbers; the card number passes the checksum.
PRIVATE = "mail a.b@x-y.example.com, 10.0.0.255 or 1.2.3.999 card 4111 1111-1111 1111 call +1 (555) 010-9999. a@b@c.de 1.2.3.4.5.6.7.8"


def test_personal_data_by_pattern_and_context(spark):
    spans = personal_data.base_spans(PRIVATE)
    assert [(personal_data.KINDS[k], PRIVATE[a:b]) for k, a, b in spans] == [
        ("email", "a.b@x-y.example.com"), ("email", "b@c.de"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    texts = [f"please ring me at +1 555 010 {i:04d} before noon" for i in range(30)] + ["please ring me at 555-0100-77 before noon", "built 2024-2025 here", None, ""]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).withColumn("all", personal_data.listed("spans")).collect()}
    assert got[30]["all"] == "phone:18:29" and not got[30]["base"]
    assert got[31]["all"] == got[32]["all"] == got[33]["all"] == ""


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    documents(spark, [PRIVATE, "call +1 555 010 9999", None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, got.collect())) == [(0, 2, 3, 1, 1), (1, 0, 0, 0, 1), (2, 0, 0, 0, 0)]


def test_identifiers_written_in_groups_are_found(spark):
    # Made-up numbers in a context that known phone numbers teach.
    texts = [f"please ring me at +1 555 010 {i:04d} before noon" for i in range(30)]
    grouped = ["0171 555 0123", "(555) 010-9999", "DE89 3704 0044 0532 0130 00"]
    texts += [f"please ring me at {g} before noon" for g in grouped]
    texts += ["in 2019 2020 2021 it rained", "please ring me at " + "1234 " * 20 + "before noon"]
    found = personal_data.find_personal_data(documents(spark, texts)).select("doc_id", "spans")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found.collect()}
    for i, g in enumerate(grouped):
        assert (18, 18 + len(g)) in got[30 + i]
    assert not got[33] and (18, 117) not in got[34]
    clean = documents(spark, texts).join(found, "doc_id").select("doc_id", personal_data.redact("text", "spans").alias("text"))
    assert {r.text for r in clean.filter("doc_id < 33").collect()} == {"please ring me at [PHONE] before noon"}


def test_later_copies_of_a_passage_go(spark):
    passage = prose(50, 54)
    texts = [prose(1, 45) + "\n" + passage + " " + prose(2, 45), prose(3, 45) + " " + passage + "\n" + prose(4, 45), prose(5, 90), None, "", "Ok. Ok. Ok."]
    got = repeated_passages.cut_repeated_passages(documents(spark, texts)).collect()
    assert [r.doc_id for r in got] == [1]
    assert got[0].n_removed == 6 and got[0].text.split() == (prose(3, 45) + " " + prose(4, 45)).split()


def test_long_passages_inside_sentences_go(spark):
    def plain(seed, n):
        return prose(seed, n).replace(".", "")

    passages = [plain(100 + i, 50) for i in range(40)]
    texts = [f"{plain(200 + i, 15)} {p} {plain(300 + i, 15)}." for i, p in enumerate(passages)]
    texts += [f"{plain(400 + i, 30)} {p} {plain(500 + i, 9)}." for i, p in enumerate(passages)]
    got = {r.doc_id: r.text.split() for r in repeated_passages.cut_repeated_passages(documents(spark, texts)).collect()}
    assert sorted(got) == list(range(40, 80))
    for i, left in got.items():
        assert len(left) <= 89 - repeated_passages.MIN_WORDS
        assert left[:30] == texts[i].split()[:30] and left[-9:] == texts[i].split()[-9:]


def test_every_long_repeat_is_found_and_nothing_else_goes(spark):
    r = random.Random(8)
    source = prose(60, 400)
    texts = []
    for i in range(60):
        n, at = r.choice([10, 20, 24, 49, 55, 90]), r.randrange(300)
        texts.append(f"{prose(1000 + i, r.randrange(40))} {' '.join(source.split()[at : at + n])} {prose(2000 + i, r.randrange(40))}")
    texts += ["again and " * 60, "again and " * 60, texts[7], texts[7]]
    ids = [*range(len(texts) - 1), len(texts) - 2]
    rows = documents(spark, texts, ids)
    got = {row.doc_id: re.findall(r"\w+", row.text) for row in repeated_passages.cut_repeated_passages(rows).collect()}

    def windows(tokens, size):
        return [" ".join(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]

    tokens = [re.findall(r"\w+", text) for text in texts[:-1]]
    left = [got.get(i, t) for i, t in enumerate(tokens)]
    sure, least = repeated_passages.MIN_WORDS + 3 * repeated_passages.PIECE_WORDS, repeated_passages.MIN_WORDS
    for i, t in enumerate(tokens):
        earlier_sure = {w for e in tokens[:i] for w in windows(e, sure)}
        earlier_least = {w for e in tokens[:i] for w in windows(e, least)} | {w for k, w in enumerate(windows(t, least)) if w in windows(t[: k + least - 1], least)}
        if any(w in earlier_sure for w in windows(t, sure)):
            assert len(left[i]) <= len(t) - least
        if not any(w in earlier_least for w in windows(t, least)):
            assert left[i] == t
    # No passage is lost: each is still somewhere, in the text that had it first.
    assert {w for t in tokens for w in t} == {w for t in left for w in t}
    assert left[60] and not left[61]


def test_sentences_with_other_numbers_stay(spark):
    # Made-up reports from one template.
    texts = [f"On day {i} the north station measured {i * 7} units of rain. The south station measured {i * 3}.{i} units in the same hours." for i in range(1, 5)]
    assert repeated_passages.cut_repeated_passages(documents(spark, texts)).count() == 0
    assert repeated_passages.cut_repeated_passages(documents(spark, [*texts, texts[2]])).count() == 1


def test_quality_measures_and_bounds(spark):
    texts = ["a b c a b c", "x\nx\n\n# $\nx", None, "", "a a a a", prose(1, 80)]
    got = {r.doc_id: r for r in quality_rules.measure(documents(spark, texts).select("doc_id", "text")).collect()}
    assert [got[i].n_repeat_words for i in range(6)] == [6, 0, 0, 0, 4, 0]
    assert (got[1].n_dup_lines, got[1].n_symbols, got[1].n_words) == (2, 2, 5)
    cases = spark.createDataFrame([(0, 100), (3, 200), (40, 9000)], "k bigint, n bigint")
    from math import comb

    for k, n, p in cases.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_measures_replace_columns_of_their_names(spark):
    docs = documents(spark, ["a b c", None]).select("doc_id", "text", F.lit("own").alias("n_words"), F.lit("own").alias("n_lines"))
    assert [r.n_words for r in quality_rules.measure(docs).orderBy("doc_id").collect()] == [3, 0]


def test_cutoffs_for_a_language_with_few_labels(spark):
    good = [(i, ("a", "b", "c", "d")[i % 4], prose(i, 60)) for i in range(4 * 230)]
    # In one language every tenth good text is full of symbols, as the junk is.
    good = [(i, lang, text.replace(" ", " #&") if lang == "d" and i % 40 == 3 else text) for i, lang, text in good]
    junk = [(-1 - i, lang, prose(i, 60).replace(" ", " #&")) for i, lang in enumerate("abcde")]
    measured = quality_rules.measure(spark.createDataFrame(good + junk, "doc_id bigint, lang string, text string"))
    cutoffs = quality_rules.choose_cutoffs(measured.filter("doc_id >= 0"), "lang")
    kept = quality_rules.apply_rules(measured, cutoffs, "lang").filter("kept")
    assert {r.lang for r in kept.filter("doc_id < 0").collect()} == {"d", "e"}
    assert kept.filter("doc_id >= 0").count() == len(good)


def test_chat_format_reads_back(spark):
    # Made-up turns, some of which look like marks of a template.
    turns = [(1, 2, "user", "b\n[INST]"), (1, 1, "user", "<|end|> &lt;"), (1, 3, "assistant", "</s>"), (1, 4, "assistant", None), (1, 5, "as\nk", "é"), (2, None, None, "")]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: [tuple(t) for t in r.t] for r in rows.select("conv_id", chat_format.read_turns("formatted").alias("t")).collect()}
    assert got == {1: [("user", "<|end|> &lt;"), ("user", "b\n[INST]"), ("assistant", "</s>"), ("assistant", ""), ("as\nk", "é")], 2: [("", "")]}
    digest = chat_format.conversation_digests(rows).filter("conv_id = 1").first()
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (5, 4, hashlib.sha256(b"</s>").hexdigest())


def test_token_totals_follow_changes_once(spark, tmp_path):
    table, kind = str(tmp_path / "totals"), "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"

    def changes(*rows):
        return spark.createDataFrame(rows, f"old {kind}, new {kind}")

    a, b, c = ("s", "en", "1", 10), ("s", "en", "1", 5), (None, "de", "2", None)
    assert token_rollup.token_totals(spark, table).count() == 0
    assert token_rollup.commit_batch(spark, table, "1", changes((None, a), (None, b), (None, c)))
    assert token_rollup.commit_batch(spark, table, "2", changes((a, ("s", "en", "2", 7)), (b, None)))
    assert not token_rollup.commit_batch(spark, table, "2", changes((a, None)))
    assert sorted(map(tuple, token_rollup.token_totals(spark, table).collect()), key=str) == [("s", "en", "2", 1, 7), (None, "de", "2", 1, 0)]
