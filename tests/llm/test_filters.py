"""URL rules, quality rules, learned scores and benchmark search on small made-up rows and on labelled documents."""

from __future__ import annotations

import collections
import functools
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from series_catalog.llm import compression_score, contained_items, queries, rule_cascade, toxic_grammar, url_rules
from series_catalog.llm.labelled import LabelledText, labelled_sample

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_the_longest_fitting_rule_decides(spark):
    rules = [("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/y", "allow"), ("com/", "block")]
    urls = {
        "http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"),
        "http://b.a.org/x/yz#t": ("b.a.org", "/x/yz", "a.org/x/y", "allow"),
        "http://ba.org/x/1": ("ba.org", "/x/1", "org/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "x://y.com/://z": ("y.com", "/://z", "com/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "made up") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    assert [tuple(row[1:]) for row in sorted(url_rules.judge_urls(pages, rules).collect())] == list(urls.values())
    assert url_rules.judge_urls(pages.limit(0), []).count() == 0


def test_text_counts_match_a_plain_count(documents, texts, no_documents):
    judged = {row.doc_id: row for row in rule_cascade.judge_texts(documents).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = judged[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        n = len(words)
        rejected = (
            row.n_symbols > 0.1 * n
            or (text or "").count("!") > 0.3 * n
            or row.n_dup_lines > 0.4 * len((text or "").split("\n"))
            or len(set(words)) < 0.3 * math.sqrt(n) * min(math.sqrt(n), 30)
            or not 2 * n <= row.word_chars <= 15 * n
            or not re.search(r"[^\W\d_]", text or "")
        )
        assert row.kept == (not row.base_failed and not rejected)
        assert (row.failed_rule is not None) == (not row.base_failed and rejected)
    assert rule_cascade.judge_texts(no_documents).count() == 0


def test_distinct_words_are_counted_only_for_texts_that_reach_their_rule(documents):
    def counts(docs):
        return docs._jdf.queryExecution().analyzed().toString().count("array_distinct")

    assert counts(rule_cascade.with_text_counts(documents)) == 1  # that of lines
    assert counts(rule_cascade.judge_texts(documents)) == 2


def test_rules_that_reject_more_come_first(spark):
    docs = spark.range(1000).withColumn("x", F.col("id") % 100)
    rules = [rule_cascade.Rule("never", F.col("x") < 0), rule_cascade.Rule("most", F.col("x") < 90)]
    assert [rule.name for rule in rule_cascade.order_rules(docs, rules)] == ["most", "never"]


def test_costly_rules_come_after_cheap_ones_that_reject_as_much(spark):
    docs = spark.range(1000).withColumn("x", F.col("id") % 100)
    slow = F.aggregate(F.sequence(F.lit(0), F.col("x") + 3000), F.lit(0).cast("long"), lambda total, i: total + i % 7)
    rules = [rule_cascade.Rule("slow", (slow > 0) & (F.col("x") < 50)), rule_cascade.Rule("fast", F.col("x") >= 50)]
    assert [rule.name for rule in rule_cascade.order_rules(docs, rules)] == ["fast", "slow"]


def test_the_sample_is_bounded_and_from_all_over(spark):
    rows = [row.id for row in rule_cascade.sampled(spark.range(100_000), 500).collect()]
    assert 350 < len(rows) < 650 and min(rows) < 5000 and max(rows) > 95_000
    assert rule_cascade.sampled(spark.range(30), 500).count() == 30


@pytest.mark.parametrize(("query", "label", "least"), [(queries.scored_quality, "quality", 0.95), (queries.scored_toxicity, "toxic", 0.93)])
def test_scores_hold_on_labels_that_were_not_learned(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    scored = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_surroundings_weigh_an_insult():
    # The insults are invented words.
    lexicon = toxic_grammar.Lexicon({"grunk": 1.0, "blor*": 0.9})
    texts = ("you grunk", "a grunk", "you are not grunk", "he said you grunk", "grunk you are", "it grunk. you know")
    plain, alone, denied, reported, before, apart = (toxic_grammar.clause_weight(text, lexicon) for text in texts)
    assert 0 < denied < reported < plain == pytest.approx(before)
    assert alone == apart < plain
    assert toxic_grammar.clause_weight("a blorify. a Blorix!", lexicon) > toxic_grammar.clause_weight("a blorify.", lexicon)
    assert toxic_grammar.clause_weight("", lexicon) == 0 == len(toxic_grammar.learn_insults([LabelledText("one text", 1, 1.0)]))


def test_a_threat_needs_its_object():
    weight = functools.partial(toxic_grammar.clause_weight, lexicon=toxic_grammar.Lexicon({}))
    assert weight("i will hurt you") == weight("ich werde dich umbringen") == 2.0
    assert weight("it may hurt. you know") == weight("they hurt") == 0
    assert 0 < weight("i will not hurt you") < weight("he said i will hurt you") < 2.0
    few_labels = toxic_grammar.fit_toxicity([LabelledText("a text", 0, 1.0), LabelledText("", 0, 1.0)])
    low, high = few_labels.scores([0.0, weight("i will kill you")])
    assert low < 0.5 < 0.7 < high


def test_the_composed_table_weighs_clauses_as_its_parts_say():
    rng = random.Random(3)
    g = toxic_grammar
    anyone = (g.TARGET, g.OBJECT)
    for _ in range(3000):
        clause = [rng.choice(b"ITGONRoooo") for _ in range(rng.randint(1, 14))]
        expected = 0.0
        for i, symbol in enumerate(clause):
            if symbol in g.HARMS:
                harm = g.HARMS[symbol]
                after = list(itertools.takewhile(lambda x: x not in g.HARMS, clause[i + 1 : i + 4]))
                before = set(clause[max(0, i - 6) : i]) & set(anyone) if symbol == g.INSULT else g.OBJECT in clause[max(0, i - 3) : i]
                weight = harm.aimed if before or set(after) & set(anyone) else harm.alone
                weight *= harm.denied if g.NEGATION in clause[max(0, i - 2) : i] else 1
                expected += weight * (harm.reported if g.REPORT in clause[max(0, i - 8) : i] else 1)
        state, found = 0, 0.0
        for symbol in clause:
            state, weight = g.grammar()[state][symbol]
            found += weight
        assert found == pytest.approx(expected)


def test_items_are_found_wherever_they_stand(spark, documents, texts):
    items = {7: " ".join(texts[132].split(" ")[2000:2030]), 8: texts[133], 9: "Two words", 10: "", 11: None, 12: "nowhere at all to be found in these", 13: texts[20]}
    table = spark.createDataFrame([(i, text, 1) for i, text in items.items()], "item_id long, text string, doc_id int")
    found = {(row.doc_id, row.item_id) for row in contained_items.contained_items(documents, table).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = {(d, i) for i, item in items.items() if shingles(item) for d, text in texts.items() if len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    assert found == expected | {(5, 9), (6, 9)}
    kept = contained_items.without_items(documents, table)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == set(texts) - {d for d, _ in found}
    assert contained_items.contained_items(documents, table.limit(0)).count() == 0


def test_items_with_few_distinct_shingles_are_found(spark, texts):
    words = texts[132].split(" ")
    items = [" ".join(words[at : at + size]) for size in (5, 6, 7, 8) for at in range(0, 4900, 100)]
    items += [" ".join(words[at : at + 3] * 12) for at in range(0, 900, 30)]
    holder = " ".join([*words, *(f"{item} {' '.join(words[k * 40 : k * 40 + 90])}" for k, item in enumerate(items[-30:]))])
    docs = spark.createDataFrame([(1, holder), (2, " ".join(words[::-1])), (3, None)], "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [(row.doc_id, row.item_id, row.containment) for row in contained_items.contained_items(docs, table).collect()]
    assert sorted(found) == [(1, i, 1.0) for i in range(len(items))]
    assert [row.doc_id for row in contained_items.without_items(docs, table).sort("doc_id").collect()] == [2, 3]


def test_sampled_texts_are_whole(spark):
    texts = {i: f"{'word ' * 6000}end {i}" for i in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("kind"))
    sample = labelled_sample(docs, labels, "kind", F.lit(True))
    assert [(row.text, row.label, row.weight) for row in sample] == [(text, i % 2, 1.0) for i, text in texts.items()]
    fewer = labelled_sample(docs, labels, "kind", F.lit(True), most_bytes=70_000)
    assert {row.text for row in fewer} < set(texts.values())
    assert [(row.label, row.weight) for row in fewer].count((1, 10 / 3)) == 3 == len(fewer) / 2


def test_dictionaries_hold_pieces_from_all_over_every_text():
    texts = [b"".join(b"%04d:%03d " % (i, k) for k in range(500)) for i in range(1000)]
    dictionary = compression_score.dictionary_of([*texts, b"", b"short"])
    halves = {(int(text), int(at) // 250) for text, at in re.findall(rb"(\d{4}):(\d{3}) ", dictionary)}
    assert halves == {(i, half) for i in range(1000) for half in (0, 1)}
    assert b"short" in dictionary and len(dictionary) <= compression_score.DICTIONARY_BYTES
    assert compression_score.dictionary_of([]) == b""
