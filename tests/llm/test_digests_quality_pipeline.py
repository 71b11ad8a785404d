"""Digests, the quality network and the corpus pipeline on texts made up here (the password too)."""

import random

import corpus_pipeline
from parcelmart.llm.languages import language_column, learn_languages
from parcelmart.llm.quality import learn_quality, quality_column
from parcelmart.llm.text_digests import bucket_digest, digest_column, digest_likeness, likeness_column

WORDS = "river stone garden window letter market bridge winter summer basket candle forest harbour kitchen ladder".split()


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing"]) for _ in range(n)) + "."


def slow_difference(a, b):
    quartiles = lambda d: [int(d[i : i + 2], 16) >> s & 3 for i in range(2, len(d), 2) for s in (6, 4, 2, 0)]
    length = max(0, abs(int(a[:2], 16) - int(b[:2], 16)) - 2)
    return length + sum(6 if abs(x - y) == 3 else abs(x - y) for x, y in zip(quartiles(a), quartiles(b)))


def test_digests_compare_texts(spark):
    text = prose(1, 400)
    other = "".join(random.Random(2).choice("0123456789<>/=") for _ in text)
    edited = text[: len(text) * 9 // 10] + other[: len(text) // 10]
    digests = [bucket_digest(t) for t in (text, edited, other, "", None, "x" * 3_000_000)]
    assert digests[3] == digests[4] and len({len(d) for d in digests}) == 1
    for a in digests:
        likeness = digest_likeness([a] * len(digests), digests)
        assert list(likeness) == [max(0.0, 1 - slow_difference(a, b) / 256) for b in digests]
    same, near, far = digest_likeness([digests[0]] * 3, digests[:3])
    assert same == 1 > near > 0.4 > far
    pairs = spark.createDataFrame([(text, text), (None, ""), (text, other)], "a string, b string")
    found = pairs.select(likeness_column(digest_column(pairs.a), digest_column(pairs.b)).alias("x")).collect()
    assert [r.x for r in found] == [1.0, 1.0, far]
    assert pairs.limit(0).select(digest_column(pairs.a)).count() == 0


def markup(seed):
    r = random.Random(seed)
    return "".join(f"<td>{r.randrange(10**6)}</td>|$$|" for _ in range(40))


def test_quality_on_held_out_texts(spark):
    docs = spark.createDataFrame([(i, prose(i) if i % 2 else markup(i)) for i in range(80)] + [(90, None), (91, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(90, 1), (91, None)], "doc_id long, quality int")
    net = learn_quality(docs, labels, "doc_id", "text", "quality")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_column(docs.text, net).alias("score")).collect()}
    assert len(scores) == 82 and all(0 <= s <= 1 for s in scores.values()) and scores[90] == scores[91]
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80))
    untrained = learn_quality(docs, labels.limit(0), "doc_id", "text", "quality")
    assert 0 <= untrained.score(None) <= 1


def test_languages_without_any_label(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    found = docs.select(language_column(docs.text, learn_languages(docs, "doc_id", "text", "lang")).alias("x")).first().x
    assert tuple(found) == ("und", 0.0)


def test_pipeline_stages_keep_clean_documents_and_columns(spark, scratch):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion at dawn."
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 50)) for i in range(100)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    texts = {i: prose(i) if i < 50 else markup(i) for i in range(100)}
    texts |= {100: texts[3], 101: prose(101) + " " + item, 102: prose(102) + " password=made-up-1234", 103: prose(103, 20_000)}
    # Columns by the names that the stages use themselves must come through.
    rows = [(i, t, "en", "a", len(t), i, "f", "b") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row long, _findings string, _blob string"
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, None, None, None)], schema)
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.collect()}

    good = stages["quality"](spark, docs, scratch)
    assert {*range(50), 100, 101, 102, 103} <= ids(good) and not ids(good) & set(range(50, 100))
    prose_docs = docs.where("doc_id < 50 or doc_id >= 100 or doc_id is null")
    single = stages["near_duplicates"](spark, prose_docs.union(prose_docs), scratch)
    assert single.count() == 54 and ids(single) == {*range(50), 101, 102, 103, None}
    assert ids(stages["decontamination"](spark, docs, scratch)) == {*texts, None} - {101}
    hidden = stages["secrets"](spark, docs, scratch)
    after = {r.doc_id: r for r in hidden.collect()}
    assert after[102].text == prose(102) + " [REDACTED]" and after[102].n_chars == len(after[102].text)
    assert after[None].text is None and all(after[i].text == t for i, t in texts.items() if i != 102)
    for name in ("quality", "near_duplicates", "decontamination", "secrets"):
        empty = stages[name](spark, docs.limit(0), scratch)
        assert empty.columns == docs.columns and empty.count() == 0
    assert stages["tokens"](spark, docs, scratch).count() == len(texts) + 1
    assert stages["tokens"](spark, docs.limit(0), scratch).count() == 0
