"""Operators on whole texts, against brute force, round trips and held-out rows built here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from socialstream.llm import queries
from socialstream.llm.bm25_search import top_documents
from socialstream.llm.language_id import learn_languages, predict_languages
from socialstream.llm.masked_lm import Shape, WindowNetwork, first_weights, pseudo_likelihood, score_texts, train_network
from socialstream.llm.minhash_dedup import near_duplicates
from socialstream.llm.mixing import mix_documents, mixing_plan
from socialstream.llm.subword_sampling import Vocabulary, decode, decode_segmentations, sample_segmentations

SCHEMA = "doc_id bigint, text string, lang string, source string, _copies int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentences(seed, n, size=40):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(500)}" for _ in range(size)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies in a chain, exact copies, odd texts, and a column name the operators use themselves."""
    rng, texts = random.Random(3), sentences(1, 30)
    for text in texts[:5]:
        for _ in range(12):
            parts = text.split(" ")
            for _ in range(rng.randrange(4)):
                parts[rng.randrange(len(parts))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(parts))
    texts += [texts[0].upper(), texts[0], None, "", " \t\n", "one", "ONE", "a b ▁ 日本 \U0001f937", "long " * 5000]
    rows = [(i * 7 % 1000, t, ("en", None)[i % 2], ("s1", "s2", None)[i % 3], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_components(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = words_of(text)
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and label[a] > label[b]:
                    both = len(sets[a] & sets[b])
                    if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("words, block_sets", [(2, 512), (2, 4), (5, 512)])
def test_near_duplicates_match_brute_force(docs, words, block_sets):
    want = brute_components([(r.doc_id, r.text) for r in docs.collect()], words, 80)
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=words, block_sets=block_sets).collect()}
    assert got == want


def test_mix_meets_targets_and_repeats_itself(docs):
    rows = mixing_plan(docs).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    assert sorted(mixing_plan(docs.repartition(5)).collect()) == sorted(mixing_plan(docs).collect())
    size = Counter()
    for r in rows:
        assert r.size == len(words_of(r.text)) and 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
    weights = {"s1": 5, "s2": 2, None: 1}
    target, left, open_sources = {}, 1.5 * sum(size.values()), set(weights)
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * size[s]}
        if not full:
            target.update({s: level * weights[s] for s in open_sources})
            break
        target.update({s: 2 * size[s] for s in full})
        left, open_sources = left - sum(2 * size[s] for s in full), open_sources - full
    for s in weights:
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {size[s]}
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= max(r.size for r in own)


def test_mixed_corpus_keeps_columns(docs):
    mixed, plan = mix_documents(docs), mixing_plan(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {r.doc_id: r.copies for r in plan.collect() if r.copies}


def test_segmentations_are_distinct_and_decode_exactly(docs):
    vocabulary = queries.default_vocabulary()
    samples = sample_segmentations(docs, vocabulary, samples=3)
    rows = decode_segmentations(samples, vocabulary).collect()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id for r in rows} == set(text)
    assert all(r.text == text[r.doc_id] and 0 <= r.inclusion <= 1 and r.log_prob <= 1e-9 for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert sorted(map(str, rows)) == sorted(map(str, sample_segmentations(docs, vocabulary, samples=3, decoded=True).collect()))
    assert sorted(map(str, samples.collect())) == sorted(map(str, sample_segmentations(docs.repartition(7), vocabulary, samples=3).collect()))


def test_decoding_in_blocks():
    vocabulary = Vocabulary([b"", b" a", b" ", "é".encode(), b"bc"], np.zeros(5), np.ones(5, bool), np.zeros(256, np.int32))
    rows = pa.array([[1, 3], None, [], [2, 4, 1], [2]], pa.list_(pa.int32()))
    for pieces in (1, 2, 100):
        assert decode(rows, vocabulary, pieces).to_pylist() == ["aé", None, "", "bc a", ""]
        assert decode(rows[3:], vocabulary, pieces).to_pylist() == ["bc a", ""]


def test_sample_of_languages_is_bounded_where_rows_share_ids(spark):
    rows = [(None if i % 2 else 7, f"{'the thing' if i % 3 else 'das ding'} {i}", "en" if i % 3 else "de") for i in range(300)]
    labelled = spark.createDataFrame(rows, "id bigint, text string, lang string")
    assert learn_languages(labelled, per_language=20).names == ["de", "en"]


def test_first_segmentation_follows_its_probability(spark):
    vocabulary = queries.default_vocabulary()
    rows = sample_segmentations(spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the thing").alias("text")), vocabulary, samples=2).collect()
    seen = Counter(tuple(r.ids) for r in rows if r.sample == 0)
    chance = {tuple(r.ids): math.exp(r.log_prob) for r in rows}
    for ids, n in seen.most_common(3):
        assert n / 4000 == pytest.approx(chance[ids], abs=4 * math.sqrt(chance[ids] / 4000) + 0.002)


def test_languages_on_held_out_texts(spark):
    syllables = {"en": "th er ing and", "de": "sch ung ein ver", "es": "ado cion los que", "fr": "eau ment oui les"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(s.split()) + rng.choice(s.split()) for _ in range(15)), lang) for lang, s in syllables.items() for i in range(60)]
    learned = spark.createDataFrame([(i, t, x) for n, (i, t, x) in enumerate(rows) if n % 3], "id bigint, text string, lang string")
    held = spark.createDataFrame([(n, t, x) for n, (i, t, x) in enumerate(rows) if not n % 3] + [(-1, None, "en"), (-2, "12 34 !", "en")], "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in predict_languages(held, learn_languages(learned)).collect()}
    assert all(got[r.doc_id].lang_pred == r.lang for r in held.where("doc_id >= 0").collect())
    assert [(got[i].lang_pred, got[i].score) for i in (-1, -2)] == [("und", 0.0)] * 2
    assert {r.lang_pred for r in predict_languages(held, learn_languages(learned.limit(0))).collect()} == {"und"}


def test_unlabelled_corpus_keeps_every_text_with_a_letter(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert Counter(kept.collect()) == Counter(r for r in unlabelled.collect() if r.text and r.text.strip())


def test_languages_are_judged_by_row(spark):
    letters = {"en": ("thndrs", "aeo"), "de": ("chgbtz", "eiü"), "fr": ("lquxvm", "éèa"), "es": ("rñjlcd", "aoí")}
    rng = random.Random(9)
    text = lambda lang, n=60: " ".join("".join(rng.choice(sounds) for _ in range(3) for sounds in letters[lang]) for _ in range(n))
    rows = [(i % 50, text(lang), lang, "s") for i in range(100) for lang in letters]
    odd = [(1, "Привет, это обычный русский текст. " * 8, None, "s"), (1, None, None, "s"), (1, "12 34", None, "s"), (1, "Короткий", None, "s"), (None, text("en"), None, None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, source string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter(rows + odd[3:])


def test_pipeline_keeps_clean_texts_that_share_ids(spark, scratch):
    texts = sentences(12, 60)
    rows = [(i % 30, t, None, f"s{i // 30}", len(t)) for i, t in enumerate(texts)] + [(3, None, None, "s0", None), (4, texts[0], None, "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, scratch)
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
    vocabulary = queries.default_vocabulary()
    decoded = {r.text for r in decode_segmentations(corpus_pipeline.run(spark, scratch), vocabulary).collect()}
    assert decoded <= set(texts) and len(decoded) > 50


def test_mix_copies_rows_that_share_ids_by_their_source(spark):
    rows = [(i, "w " * (5 + i % 7), s) for i in range(400) for s in ("a", "b", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    words = Counter()
    for r in mix_documents(docs).collect():
        words[r.source] += len(r.text.split())
    targets = {(r.source_size, r.target) for r in mixing_plan(docs).collect()}
    size = sum(5 + i % 7 for i in range(400))
    assert len(targets) == 3 and sorted(words.values()) == pytest.approx(sorted(t for _, t in targets), abs=15) and all(s == size for s, _ in targets)


def test_near_duplicates_with_repeated_ids_are_dropped_by_row(spark):
    a, b, c = sentences(8, 3)
    rows = [(1, a), (2, b), (2, b), (3, a), (3, c), (4, c), (5, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    found = [tuple(r) for r in kept.collect()]
    assert sorted(text for _, text in found if text) == sorted([a, b, c])
    assert (1, a) in found and (2, b) in found and (5, None) in found and len(found) == 4


def test_fluent_text_scores_above_shuffled_text(spark):
    rng = random.Random(1)
    follows = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(2)] for i in range(60)}

    def sentence():
        found = ["w0"]
        while len(found) < 60:
            found.append(rng.choice(follows[found[-1]]))
        return found

    shape = Shape(classes=8, class_size=16, width=16)
    texts = spark.createDataFrame([(i, " ".join(sentence())) for i in range(2000)], "key bigint, text string").repartition(2)
    model = train_network(texts, shape)
    pairs = [sentence() for _ in range(100)]
    rows = [(2 * i, " ".join(s)) for i, s in enumerate(pairs)] + [(2 * i + 1, " ".join(rng.sample(s, len(s)))) for i, s in enumerate(pairs)]
    scored = score_texts(spark.createDataFrame([*rows, (-1, None), (-2, " ")], "doc_id bigint, text string"), *model, shape).collect()
    mean = {r.doc_id: r.per_word for r in scored}
    assert sum(mean[2 * i] > mean[2 * i + 1] for i in range(100)) >= 95
    assert [(r.words, r.log_likelihood, r.per_word) for r in scored if r.doc_id < 0] == [(0, 0.0, None)] * 2


def test_training_predicts_every_word(spark):
    """The vector of a word changes only if a word next to it was predicted."""
    shape = Shape(classes=1, class_size=64, width=4, window=1)
    texts = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(64)))], "key bigint, text string")
    _, weights, _, _ = train_network(texts, shape)
    before, after = (WindowNetwork(w, shape).part["vectors"] for w in (first_weights(0, np.ones(64), shape), weights))
    assert (before != after).any(axis=1)[1:].all()


def test_rare_words_have_their_own_probability(spark):
    """Both texts differ in a word outside the vocabulary that is nine times as frequent in one."""
    shape = Shape(classes=1, class_size=2, width=4)
    texts = ["a b a b"] * 50 + ["a seldom b"] + ["a often b"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scored = {r.doc_id: r for r in pseudo_likelihood(docs, shape=shape).collect()}
    assert len(scored) == 60 and scored[50].words == scored[51].words == 3
    assert scored[51].log_likelihood - scored[50].log_likelihood == pytest.approx(math.log(9))


def test_search_matches_full_scoring(docs):
    texts = [(r.doc_id, Counter(words_of(r.text))) for r in docs.collect()]
    asked = docs.where("doc_id % 3 = 0")
    in_docs = Counter(w for _, c in texts for w in c)
    mean = sum(sum(c.values()) for _, c in texts) / len(texts)
    got = {}
    for r in top_documents(docs, asked, k=5, shard_documents=20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score))
    for doc_id, query in texts:
        if doc_id % 3 == 0:
            scores = [
                sum(n * math.log1p((len(texts) - in_docs[w] + 0.5) / (in_docs[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                    for w, n in query.items())
                for _, c in texts
            ]
            assert [s for _, s in sorted(got.get(doc_id, []))] == pytest.approx(sorted((s for s in scores if s > 0), reverse=True)[:5])


def test_search_results_do_not_depend_on_parts_and_shards(docs):
    found = [sorted(map(tuple, top_documents(docs, docs.where("doc_id % 9 = 0"), 3, parts=n, shard_documents=size).collect())) for n, size in ((1, 7), (3, 1000))]
    assert [r[:2] for r in found[0]] == [r[:2] for r in found[1]] and len(found[0]) > 20
    assert [r[3] for r in found[0]] == pytest.approx([r[3] for r in found[1]])  # sums may differ in their last digit, and so the order of copies


def test_empty_tables_give_empty_results(docs):
    none, vocabulary = docs.limit(0), queries.default_vocabulary()
    for result in (near_duplicates(none), mixing_plan(none), mix_documents(none), sample_segmentations(none, vocabulary), top_documents(none, none)):
        assert result.collect() == []
    shape = Shape(classes=2, class_size=4, width=4)
    assert score_texts(none, *train_network(none.select(F.col("doc_id").alias("key"), "text"), shape), shape).collect() == []
