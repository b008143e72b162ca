"""Held-out accuracy of the models, page extraction by hand cases, search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from loanrisk.llm import language, main_text, metric_search, quality, queries
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark, odd_docs):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.fit_languages(docs)
    right = language.identify_languages(docs, model).join(docs, "doc_id").where("held_out")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(odd_docs, model).collect()}
    assert [odd[i] for i in (1, 2, 3)] == ["und"] * 3 and odd[6] in model.languages


def _slow_bits(sample, text, size, least):
    """Code length of a text, byte by byte, with counts looked up in the sample itself."""
    sample, text, bits = "   " + sample.lower(), "   " + text.lower(), 0.0

    def probability(context, byte):
        following = [sample[i + len(context)] for i in range(3 - len(context), len(sample) - len(context)) if sample.startswith(context, i)]
        shorter = probability(context[1:], byte) if context else 1 / size
        if not following or (len(context) == 3 and len(following) < least):
            return shorter
        kinds = len(set(following))
        return (following.count(byte) or kinds * shorter) / (len(following) + kinds)

    for i in range(3, len(text)):
        bits -= np.log2(probability(text[i - 3 : i], text[i]))
    return bits


def test_code_lengths_equal_those_of_a_slow_coder():
    sample, texts = "The cat sat on the mat; the rat sat on the cat. " * 3, ["the hat", "Satan", "on   on", "zebra? no"]
    model = language.learn({"x": [sample]})
    expected = [_slow_bits(sample, t, model.symbols, 10) for t in texts]
    assert np.allclose(model.code_lengths(texts)[:, 0], expected, atol=1e-3)
    assert language.learn({"x": ["abab " * 50], "y": ["cdcd " * 50]}).predict(["abab", "cdcd cdcd", None, "123"])[0] == ["x", "y", "und", "und"]


def test_close_languages_in_scripts_of_many_bytes():
    # Made up for the test: two languages that share an alphabet, among others with alphabets of their own.
    rng = np.random.default_rng(3)

    def text(first, n, order):
        steps = rng.choice(n, 400, p=np.roll(np.arange(1, n + 1) / (n * (n + 1) / 2), order))
        return "".join(chr(first + s) + " " * (i % 5 == 4) for i, s in enumerate(steps))

    scripts = {"ka": (0x10D0, 33, 0), "kb": (0x10D0, 33, 16), "th": (0x0E01, 46, 0), "ja": (0x3041, 80, 0), "ru": (0x0430, 32, 0)}
    model = language.learn({k: [text(*v) for _ in range(40)] for k, v in scripts.items()})
    assert model.predict([text(*v) for v in scripts.values()])[0] == list(scripts)


def test_quality_of_held_out_documents(spark, odd_docs):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).join(labels, "doc_id").where("held_out AND quality IS NOT NULL")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    odd = {r["doc_id"]: r["score"] for r in quality.score_quality(odd_docs, model).collect()}
    assert odd[1] == odd[2] == 0 and all(0 <= s <= 1 for s in odd.values())


def test_main_text_of_pages():
    # Made up for the test.
    page = """<html><head><title>T</title></head><body><nav><li><a>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Head&amp;line</h1><p>First   <b>paragraph</b>, unclosed.<p>Second.<script>var t = "</p>";</script>
    <form>Name <input></form><section id="comments"><p>Nice, really nice. I liked it.</p></section></article><footer>&copy;</footer>"""
    assert main_text.extract(page) == "Head&line\nFirst paragraph, unclosed.\nSecond."
    assert [main_text.extract(p) for p in (None, "", "<p>", "a < b", "<a " * 9)] == ["", "", "", "a < b", "<a <a <a <a <a <a <a <a <a"]


# Made up for the tests.
STORY = "".join(f"<p>{n} " + "A long sentence of the story, with a comma and an end. " * 7 + "</p>" for n in range(10))
TEASERS = "".join(f"<article><h3>Other {n}</h3><p>Teaser {n}, in short.</p></article>" for n in range(3))


def test_short_parts_of_an_article_are_kept():
    parts = """<header><h1>Headline</h1></header>{}<div class="facts"><ul><li>Fact one<li>Fact two</ul></div>
    <table><tr><th>Year<td>1999</table><section><h2>End</h2></section>"""
    for tag in ("article", "main", 'div class="story"'):
        page = f"<body><div><ul><li>Home<li>News</ul></div><{tag}>{parts.format(STORY)}</{tag.split()[0]}><div>Imprint</div></body>"
        if tag.startswith("div"):
            page = page.replace("<header>", "<div>").replace("</header>", "</div>")
        lines = main_text.extract(page).split("\n")
        assert [t for t in lines if "sentence" not in t] == ["Headline", "Fact one", "Fact two", "Year", "1999", "End"]
        assert len(lines) == 16


def test_names_that_only_resemble_those_of_menus_lose_no_text():
    parts = """<h2 id="related-work">Work</h2><h2 id="search-and-rescue">Rescue</h2><h3 id="comments">On comments</h3>
    <p>See <a title="The hidden costs">the report</a> and <a id="search-2">the list</a>, <math><mi>x</mi><mo>=</mo><mn>2</mn></math> now.</p>"""
    policy = f'<section id="social-policy"><h3>Policy</h3>{STORY}</section>'
    lines = main_text.extract(f"<article><h1>Head</h1>{parts}{STORY}{policy}</article>").split("\n")
    assert lines[:5] == ["Head", "Work", "Rescue", "On comments", "See the report and the list, x=2 now."]
    assert len(lines) == 26 and "Policy" in lines


def test_path_ratios_decide_about_doubtful_names(monkeypatch):
    page = f'<article>{STORY}<div class="related-travel"><div>Paris</div><div>Rome</div></div><div class="related-links">Lyon</div></article>'
    assert len(main_text.extract(page).split("\n")) == 10
    monkeypatch.setattr(main_text, "_path_ratios", lambda blocks: dict.fromkeys((b.path for b in blocks), 1.0))
    assert main_text.extract(page).split("\n")[10:] == ["Paris", "Rome"]


def test_text_beside_article_elements_is_kept():
    for tag in ("main", "div"):
        for page in (f"<{tag}><h1>Headline</h1>{STORY}</{tag}>{TEASERS}", f"{TEASERS}<{tag}><h1>Headline</h1>{STORY}</{tag}>"):
            lines = main_text.extract(f"<body>{page}</body>").split("\n")
            assert lines[0] == "Headline" and len(lines) == 11 and "Teaser" not in str(lines)
    lines = main_text.extract(f"<body><ul><li>Home</ul><h1>Headline</h1><p>By A. Writer</p><article>{STORY}</article></body>").split("\n")
    assert lines[:2] == ["Headline", "By A. Writer"] and len(lines) == 12


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (900, 8))
    vectors[300:600] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = metric_search.top_products(table, table.where("vec_id % 50 = 0"), k=5, page_size=64, leaf_size=16).collect()
    expected = []
    for i in range(0, 900, 50):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        expected += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == expected
    assert metric_search.top_products(table.limit(0), table.limit(0)).collect() == []


def test_search_requests_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [i % 7, i % 5]) for i in range(200)], "vec_id long, vector array<long>")
    found = metric_search.top_products(table, table.where("vec_id % 50 = 0"), page_size=16)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_pipeline_keeps_columns_and_packs(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.dtypes == docs.dtypes
    assert 0 < kept.count() < docs.count()


def test_pipeline_keeps_one_of_repeated_rows_and_null_ids(spark, make_docs):
    folder = data_dir("sf0.001")
    good = spark.read.parquet(f"{folder}/documents.parquet").where("length(text) > 2000").orderBy("doc_id")
    texts = [r["text"] for r in corpus_pipeline.keep_one_version(spark, corpus_pipeline.keep_good(spark, good, folder), folder).limit(5).collect()]
    a, b, c, d, e = texts
    rows = [(1, a), (1, a), (None, b), (None, b), (7, b + " "), (None, c), (None, d), (None, d), (9, e), (8, e), (None, e)]
    near = [(20, c + " One more."), (9, d + " And more.")]
    docs = make_docs(rows + near)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        kept[name] = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    once = [(1, a), (7, b + " "), (None, c), (None, d), (8, e)]
    assert kept["exact copies"] == sorted(once + near, key=str)
    assert kept["near-duplicates"] == sorted([(1, a), (7, b + " "), near[0], near[1], (8, e)], key=str)
    assert [i for i, _ in kept["repeated passages"]] == [i for i, _ in kept["near-duplicates"]]
    assert all(t for _, t in kept["repeated passages"])
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == {1, 7, 8, 9, 20}


def test_pipeline_numbers_rows_of_files_without_writing_their_texts(spark, make_docs, tmp_path, monkeypatch):
    make_docs([(i % 3 or None, f"text {i % 5}") for i in range(40)]).repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    written, stored = [], corpus_pipeline.stored

    def noted(df, label):
        written.append("text" in df.schema.simpleString())
        return stored(df, label)

    monkeypatch.setattr(corpus_pipeline, "stored", noted)
    rows = corpus_pipeline._numbered(docs)
    assert rows.select("row").distinct().count() == rows.count() == 40
    assert sorted(r["text"] for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()) == [f"text {i}" for i in range(5)]
    assert not any(written)
    twice = corpus_pipeline._numbered(docs.crossJoin(spark.range(2).select()))
    assert twice.select("row").distinct().count() == twice.count() == 80


def test_named_queries_take_odd_tables(spark):
    folder = data_dir("odd")
    assert queries.page_texts(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert queries.nearest_embeddings(spark, folder).where("vec_id = query_id").isEmpty()
