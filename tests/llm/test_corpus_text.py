"""Text operators against brute-force versions, on small tables with odd rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeyard.llm import (language_model, license_scan, mixing, personal_data, quality_rules, segmentation, simhash,
                          toxicity)
from lakeyard.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, source string, n_chars long, document string, copy int"
LONG = "lorem ipsum dolor sit amet " * 4_000


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids, null, empty and very long texts, repeated rows, clashing names."""
    rows = [(1, "one two three one two three four", "a"), (2, "One two three one two three four", "a"),
            (2, "One two three one two three four", "a"), (3, None, None), (4, "", "b"), (None, "alone here", "b"),
            (5, LONG, "b"), (6, "   \n\t ", "b"), (7, "ünïcode wörds 日本 🤗 ▁ <s>", None)]
    return spark.createDataFrame([(i, t, s, len(t or ""), "x", 9) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_toxicity_learns_an_insult_and_survives_odd_rows(spark, docs, empty):
    words = "the sea was calm and grey that day so we sailed on for home".split()
    texts = [(i, " ".join(words[(i * k) % 13] for k in range(1, 9)) + (" wortlump" if i % 4 == 0 else "")) for i in range(200)]
    known = spark.createDataFrame(texts, "doc_id long, text string")
    labels = known.where("doc_id < 150").select("doc_id", F.col("text").contains("wortlump").cast("int").alias("toxic"))
    scored = toxicity.with_toxicity(known, toxicity.train(known, labels)).where("doc_id >= 150").collect()
    assert all((r.toxicity >= 0.5) == ("wortlump" in r.text) for r in scored)
    none = labels.limit(0)
    kept = toxicity.drop_toxic(docs, none)
    assert kept.columns == docs.columns and kept.count() in (0, docs.count())
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum("three one" in (t or "").lower() for t in texts) == 1
    assert sum(not (t or "").strip() for t in texts) == 1  # null, empty and blank texts are one group
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_fingerprint_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(1 << 62), 1 << 62, 12)
    values = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))
              for c in centres for _ in range(25)]
    group = list(range(len(values)))
    for _ in values:  # smallest reachable key, by repeated passes over all pairs
        group = [min(group[j] for j, w in enumerate(values) if ((v ^ w) & (2 ** 64 - 1)).bit_count() <= 3) for v in values]
    rows = spark.createDataFrame(list(enumerate(values)), "key long, fingerprint long")
    found = {r.key: r.component for r in simhash.near_duplicate_groups(rows).collect()}
    assert found == dict(enumerate(group))


PLAIN = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a@.%1 2-(+0\n9", max_size=40))
def test_plain_personal_data_matches_whole_text_patterns(text):
    found = {k: [(s, e) for s, kind, e in personal_data.plain_spans(text) if kind == k] for k in range(4)}
    assert found[0] == [m.span() for m in PLAIN[0].finditer(text)]
    assert found[1] == [m.span() for m in PLAIN[1].finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert found[3] == [m.span() for m in PLAIN[3].finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    assert set(found[2]) <= {m.span() for m in PLAIN[2].finditer(text)}


@pytest.mark.parametrize("text, kind, source", [  # all invented for the test
    ("mail jo (at) example dot org now", "email", "jo (at) example dot org"),
    ("mail jo at example dot org now", "email", "jo at example dot org"),
    ("see раураl@exаmple.com", "email", "раураl@exаmple.com"),
    ("call plus one five five five 555 1234", "phone", "plus one five five five 555 1234"),
    ("card 𝟒111 1111 1111 1111", "card", "𝟒111 1111 1111 1111"),
])
def test_disguised_personal_data_is_found_at_its_place(text, kind, source):
    spans = personal_data.personal_spans(text)
    assert [(s["kind"], text[s["start"]:s["end"]], s["disguised"]) for s in spans] == [(kind, source, True)]


PARTS = ["jo", "at", "dot", "org", "example", "(", ")", "@", ".", "-", " ", " ", "\u00a0", "\u2003", "\n", "+1", "plus", "555", "0123",
         "4111 1111 1111 111", "seven", "One", "\u017fix", "\uff11"]


@settings(max_examples=3_000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=24).map("".join))
@example("mail jo\u00a0at\u00a0example\u00a0dot\u00a0org")  # these are invented for the test
@example("+1 555 0123 seven")
@example("host one.2.3.4")
def test_screening_hides_no_personal_data(text):
    (_, maybe), = personal_data._screened(pa.array([text]))
    assert maybe or not personal_data.personal_spans(text)


def test_ordinary_text_holds_no_personal_data(docs, empty):
    assert not personal_data.personal_spans("Look at example.com: the dot at one of them, in two thousand three.")
    clean = personal_data.redact_documents(docs)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.select("text").collect())) == sorted(map(str, docs.select("text").collect()))
    assert personal_data.redact_documents(empty).count() == 0


def test_poisson_thresholds_match_the_distribution(spark):
    got = spark.range(1).select(mixing.poisson_thresholds(F.lit(2.5)).alias("t")).first().t
    chance = [math.exp(-2.5) * 2.5 ** k / math.factorial(k) for k in range(len(got))]
    assert np.allclose(got, np.cumsum(chance))


def test_mixing_reaches_the_weights_and_keeps_columns(spark, docs, empty):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weight = F.when(F.col("source") == "small", 3).otherwise(1)
    shares = {r.source: r["count"] for r in mixing.mix(rows, weight, F.lit(1)).groupBy("source").count().collect()}
    assert shares["small"] == pytest.approx(15_000, rel=0.05) and shares["large"] == pytest.approx(5_000, rel=0.05)
    far = mixing.mix(rows.where("doc_id < 20"), F.lit(1), F.lit(1), total=100.0)  # means above one draw's limit
    assert far.count() == pytest.approx(2_000, rel=0.15)
    mixed = mixing.mix_evenly(docs)
    assert set(mixed.columns) == set(docs.columns) and mixed.exceptAll(mixed).count() == 0
    assert mixing.mix_evenly(empty).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return segmentation.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _all_segmentations(segmenter, text):
    if not text:
        yield 0.0, ()
    for end in range(1, len(text) + 1):
        if edge := segmenter.edge(text[:end]):
            yield from ((edge[1] + cost, edge[0] + ids) for cost, ids in _all_segmentations(segmenter, text[end:]))


@pytest.mark.parametrize("text", ["the cat", " a  b", "x\n\ny", "日🤗a", "▁ x", "worthless", "eee e"])
def test_best_segmentations_match_enumeration(pieces, text):
    segmenter = segmentation.Segmenter(pieces)
    packed, cost, runners_up = segmenter.segment_all([text], 4)[0]
    everything = sorted(_all_segmentations(segmenter, " " + text))[:4]
    assert np.allclose([cost] + [r["cost"] for r in runners_up], [c for c, _ in everything])
    best = np.frombuffer(packed, "<i4").tolist()
    for runner_up in runners_up:
        ids = list(best)
        for edit in reversed(runner_up["edits"]):
            ids[edit["at"]:edit["at"] + edit["removed"]] = edit["ids"]
        assert tuple(ids) in {i for _, i in _all_segmentations(segmenter, " " + text)}


def test_words_solved_together_match_words_solved_alone(pieces):
    together, alone = segmentation.Segmenter(pieces), segmentation.Segmenter(pieces)
    words = {" the", " then", " thenceforth", " th", "t", " worthless", "ééé", "x" * 48, "  a", " naïve"}
    together.solve_many(words)
    assert together.solved == {w: alone.solve(w) for w in words}


def test_known_words_are_not_solved_again_when_the_memory_is_full(pieces, monkeypatch):
    monkeypatch.setattr(segmentation, "REMEMBERED", 3)
    segmenter = segmentation.Segmenter(pieces)
    segmenter.solve_many({" the", " cat"})
    known = segmenter.solved[" the"]
    segmenter.solve_many({" the", " dog", " sat"})
    assert segmenter.solved[" the"] is known and " cat" not in segmenter.solved


def test_encoding_decodes_to_the_same_text(docs, empty):
    encoded = segmentation.encode_documents(docs).select("doc_id", "ids", "decodes").collect()
    assert all(r.decodes if r.ids is not None else r.decodes is None for r in encoded)
    assert sum(r.ids is None for r in encoded) == 1
    assert segmentation.encode_documents(empty).count() == 0


def test_text_measures_match_brute_force(docs):
    for row in docs.select("text", quality_rules.text_measures(F.col("text")).alias("m")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        assert (row.m.n_words, row.m.word_chars, row.m.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_rule_order_changes_no_verdict(docs, empty):
    rules = [quality_rules.Rule("short", F.length("text") < 12), quality_rules.Rule("null", F.col("doc_id").isNull())]
    ordered = quality_rules.by_rejections_per_cost(docs, rules)
    assert {r.name for r in ordered} == {"short", "null"}
    verdicts = [sorted(map(str, docs.select("doc_id", quality_rules.passes(r).alias("kept")).collect())) for r in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1]
    quality_rules.by_rejections_per_cost(empty, rules)


@pytest.mark.parametrize("sentence, words", [  # plain sentences written for the test
    ("今天天气很好我们一起去公园散步然后回家吃饭。", 60), ("昨日は友達と一緒に海辺のレストランで食事をしました。", 60),
    ("วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวนสาธารณะ", 60), ("मैं हिन्दी की किताबें पढ़ती हूँ और मित्रों को चिट्ठियाँ भी लिखती हूँ।", 10),
    ("நான் தமிழில் புத்தகங்களைப் படிக்கிறேன் நண்பர்களுக்குக் கடிதங்களும் எழுதுகிறேன்.", 10),
    ("나는 오늘 집 앞 새 길 을 걸어 갔다.", 10), ("The sea was calm that day, so we sailed on.", 10)])
def test_text_rules_keep_prose_of_any_script(spark, sentence, words):
    assert _rejections(spark, " ".join([sentence] * words)) == []


def test_text_rules_still_reject_what_is_no_prose(spark):
    assert _rejections(spark, "internationalisation " * 60) == ["long words"]
    assert _rejections(spark, "a b c " * 20) == ["short words"]
    assert _rejections(spark, "12345 67890 " * 30) == ["few letters"]


def _rejections(spark, text):
    row = spark.createDataFrame([(text,)], "text string").select("text", quality_rules.text_measures(F.col("text")).alias("m"))
    verdicts = row.select(*(F.expr(fails).alias(name) for name, fails in quality_rules.TEXT_RULES)).first().asDict()
    return [name for name, fails in verdicts.items() if fails]


def test_license_statements_yield_to_longer_ones(spark, docs):
    texts = ["Licensed under the Apache License, Version 2.0.", "the GNU Lesser General Public License", "permit licenses",
             "MIT License and mit license", "SPDX-License-Identifier: MIT"]
    found = [[(s.label, t[s.start:s.end]) for s in spark.createDataFrame([(t,)], "text string").select(
        license_scan.license_statements(F.col("text")).alias("s")).first().s] for t in texts]
    assert found == [[("apache", "Licensed under the Apache License, Version 2.0")],
                     [("lgpl", "GNU Lesser General Public License")], [],
                     [("mit", "MIT License"), ("mit", "mit license")], [("mit", "SPDX-License-Identifier: MIT")]]
    assert all(not r[0] for r in docs.select(F.coalesce(license_scan.license_statements(F.col("text")), F.array())).collect())


STATEMENTS = {
    "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa", "Licensed under CC BY-NC.": "cc-by-nc",
    "the GNU General\nPublic License": "gpl", "Common\n  Development and Distribution License": "cddl",
    "SIL Open\nFont License": "ofl", "Open\tDatabase License": "odbl", "European\nUnion Public Licence": "eupl",
    "Creative\nCommons Attribution License": "cc-by", "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "SPDX-License-Identifier: LGPL-2.1-only": "lgpl", "SPDX-License-Identifier: AGPL-3.0": "agpl", "uses MPL-2.0 code": "mpl",
    "EPL-2.0": "epl", "OFL-1.1": "ofl", "BSL-1.0": "boost", "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache,mit",
    "licensed under the GPLv3": "gpl", "Licensed under Apache-2.0": "apache", '"license": "ISC"': "isc",
    "Released under the BSD 3-Clause License": "bsd", "EUPL-1.2": "eupl", "CDDL-1.0": "cddl", "Artistic-2.0": "artistic",
    "ODbL-1.0": "odbl", "CC0-1.0": "cc0", "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "licensed under the MITRE rules, GPL-compatible": "", "Development by the general public is available at the library.": "",
    **{sentence.replace(" ", "\n", 3): label for label, _, sentence in license_scan.SENTENCES if label != "epl"},
}


def test_license_statements_are_found_and_never_screened_out(spark):
    texts = spark.createDataFrame([(t,) for t in STATEMENTS], "text string").coalesce(1)
    found = texts.select("text", license_scan.license_statements(F.col("text")).alias("s")).collect()
    assert {r.text: ",".join(sorted({s.label for s in r.s})) for r in found} == STATEMENTS
    signatures = spark.createDataFrame(license_scan.SIGNATURES, "label string, keyword string, pattern string")
    hidden = texts.crossJoin(signatures.coalesce(1)).where("text RLIKE pattern").where(
        ~F.col("text").rlike(license_scan.ANY_STATEMENT) | ~F.contains(F.lower("text"), F.col("keyword")))
    assert hidden.collect() == []


def test_elias_fano_finds_every_number():
    rng = np.random.default_rng(1)
    for size, top in ((0, 9), (1, 5), (10, 30), (5_000, 5_001), (20_000, 10 ** 12)):
        values = np.unique(rng.integers(0, top, size))
        sequence = EliasFano.of(values)
        asked = np.concatenate([values, rng.integers(0, top + 5, 500), [7 * top + 3]])
        place = {int(v): i for i, v in enumerate(values)}
        assert sequence.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
        assert (sequence.at(np.arange(len(values))) == values).all()


def plain_scores(texts, trained):
    """n_tokens, n_known, train_tokens, base_score and score of each text, by counting in dictionaries."""
    lower = {i: i + 32 for i in range(65, 91)}
    tokens = [re.findall(r"[^ \t-\r]+", (t or "").translate(lower)) + [None] for t in texts]
    learnt = [t for t, yes in zip(tokens, trained) if yes]
    one, two, three = Counter(), Counter(), Counter()
    followed, context = Counter(), Counter()
    for t in learnt:
        one.update(t)
        for before, c in zip([None, *t], t):
            two[before, c] += 1
            followed[before] += 1
        for a, b, c in zip([None, *t], t, t[1:]):
            three[a, b, c] += 1
            context[a, b] += 1
    n, pair, triple = one.total(), language_model.PAIR_WEIGHT, language_model.TRIPLE_WEIGHT

    def short(b, c):
        alone = (one[c] or 1 / language_model.GROUPS) / (n + 1)
        return (two[b, c] + pair * alone) / (followed[b] + pair)

    for t in tokens:
        score = math.log10(short(None, t[0])) + sum(
            math.log10((three[a, b, c] + triple * short(b, c)) / (context[a, b] + triple)) for a, b, c in zip([None, *t], t, t[1:]))
        yield (len(t), sum(one[c] > 0 for c in t), n, sum(math.log10((one[c] + 1) / (n + len(one) + 1)) for c in t), score)


@pytest.mark.parametrize("shard_tokens", [10 ** 6, 100])  # one shard; many, with spread words
def test_language_model_matches_plain_counts(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.5, rng.integers(1, 40)) % 90) for _ in range(150)]
    texts += [None, "", " \n\t", "W1 w2", "w1 W2", "\u00c9t\u00e9 \u65e5\u672c never\u00a0split", "w1 " * 3_000, texts[0], texts[0]]
    trained = [i % 4 != 1 for i in range(len(texts))]
    rows = spark.createDataFrame([(i, t, y, "kept") for i, (t, y) in enumerate(zip(texts, trained))],
                                 "doc_id long, text string, learn boolean, score string").repartition(3)
    found = {r.doc_id: r for r in language_model.score(rows, F.col("learn")).collect()}
    assert len(found) == len(texts)
    for i, (n_tokens, n_known, n, base, score) in enumerate(plain_scores(texts, trained)):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, n)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert r.score == pytest.approx(score, abs=0.02 * n_tokens)  # values are rounded


def test_language_model_keeps_rare_phrases_however_large_the_corpus(spark):
    """A phrase read once in training stays likelier than the same words in another order."""
    rng = np.random.default_rng(6)
    phrase, other = "amber badger climbs distant elms", "elms climbs amber distant badger"
    for size in (200, 20_000):
        filler = [" ".join(f"f{k}" for k in rng.integers(0, 5_000, 30)) for _ in range(size)]
        rows = spark.createDataFrame([(i, t) for i, t in enumerate([phrase, other, phrase, *filler])], "doc_id long, text string")
        first, second = (r.score for r in language_model.score(rows, F.col("doc_id") > 1).where("doc_id < 2").orderBy("doc_id").collect())
        assert first > second + 3


def test_language_model_survives_odd_rows(docs, empty):
    scored = language_model.score(docs, F.col("doc_id") != 5)
    assert scored.columns[:4] == ["doc_id", "source", "n_chars", "document"]
    assert scored.count() == docs.count() and scored.where("score IS NULL OR score > 0").count() == 0
    assert scored.where("doc_id = 3").first().n_tokens == 1
    untrained = language_model.score(docs, F.lit(False))
    assert untrained.where("score IS NULL OR n_known > 0").count() == 0
    assert language_model.score(empty, F.lit(True)).count() == 0
