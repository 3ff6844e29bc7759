"""Page text, URL verdicts, languages and vector search on small made-up rows."""

import time

import numpy as np
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from clinicflow.llm import html_blocks, html_text, language_id, url_filter, vector_search

ARTICLE = "The river rose again last night, and the bridge stayed closed until noon."
PAGE = f"""<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h1>Flood &amp; bridge</h1><p>{ARTICLE}</p><p>Short.</p><div class="ad">Buy now!</div><p>More&nbsp;<b>text</b>
here, with a<br>break.</p><aside>Related: rain</aside></article>
<section class="comments"><article><p>{ARTICLE}</p></article></section><form>Search <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_without_boilerplate(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>"), (4, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.fit_classifier(pages)).collect()}
    assert got == {1: f"Flood & bridge\n{ARTICLE}\nShort.\nMore text here, with a break.", 2: "", 3: "", 4: ""}
    assert html_text.fit_classifier(pages.limit(0)) == [0.0] * 8


def test_text_after_icons_and_custom_elements_stays():
    page = """<p>One <svg-icon name="a"></svg-icon>two <svg class='b' viewBox="0 > 1"/>three <math/>four <button-group>five</button-group>
    <svg><path d="x"/>no</svg>six <button>no</button><script src="a"/>no</script><nav-link>seven</nav-link> <svg >no</svg>eight</p><p>nine</p>"""
    assert [(b.text, b.hint) for b in html_blocks.blocks(page)] == [("One two three four five six seven eight", 0), ("nine", 0)]


#: Weights of html_text.features as pages like the above give them.
WEIGHTS = [0.65, 1.17, -4.2, 1.94, -2.25, 3.22, -4.2, -3.38]
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/b">Sport</a></li></ul>'


def test_names_that_only_mention_boilerplate_keep_their_text():
    text = f"Flood at the bridge\n{ARTICLE}"
    body = f"<h1>Flood at the bridge</h1><p>{ARTICLE}</p>"
    pages = [
        f'{MENU}<div class="content has-sidebar">{body}</div><div class="site-footer"><p>{ARTICLE}</p></div>',
        f'{MENU}<div class="entry-header"><h1>Flood at the bridge</h1></div><div class="entry"><p>{ARTICLE}</p></div>',
        f"{MENU}{body}{MENU}",
    ]
    assert [html_text.main_text(page, WEIGHTS) for page in pages] == [text] * 3


def test_neighbours_overrule_a_mark():
    marked = '<div class="has-promo">Yes.</div>'
    assert html_text.main_text(marked, WEIGHTS) == ""
    assert html_text.main_text(f"<p>{ARTICLE}</p>{marked}<p>{ARTICLE}</p>", WEIGHTS) == f"{ARTICLE}\nYes.\n{ARTICLE}"


def test_broken_pages_take_linear_time():
    for start in ("<a ", "<a '", '<a "', "<svg ", "<svg/ ", "<script ", "</ ", "<! ", "<!--", "<"):
        begun = time.process_time()
        html_blocks.blocks("<p>x</p>" + start * (1_000_000 // len(start)))
        assert time.process_time() - begun < 5, start


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(4)
    for _ in range(60):
        size = int(rng.integers(1, 9))
        leaning = rng.normal(size=size).round(2).tolist()
        edges = [(int(a), int(b), float(c)) for a, b, c in zip(*rng.integers(0, size, (2, 10)), rng.random(10).round(2)) if a != b]
        network = html_text.Network(leaning)
        for edge in edges:
            network.join(*edge)

        def cost(content, leaning=leaning, edges=edges):
            wrong = sum(abs(x) for i, x in enumerate(leaning) if (x > 0) != (i in content))
            return wrong + sum(c for a, b, c in edges if (a in content) != (b in content))

        best = min(cost({i for i in range(size) if bits >> i & 1}) for bits in range(1 << size))
        assert abs(cost(network.content()) - best) < 1e-6


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    urls = ["https://A.Example.org/es/1", "https://x.org/es/1", "http://example.org/en/12?q", "http://b.com/de/1", "http://b.com/fr/", "http://c.net/a#b", None, "no scheme", "http://x.org"]
    table = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, depth string")
    got = {r.page_id: r for r in url_filter.filter_urls(table).collect()}
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "org/", "example.org/en/1", "com/de/", "com/fr/", None, None, None, None]
    assert [got[i].verdict for i in range(5)] == ["block", "allow", "block", "block", "allow"]
    assert {got[i].verdict for i in range(5, 9)} <= {"allow", "block"}
    assert (got[0].host, got[0].path, got[5].path, got[6].host, got[0].depth) == ("a.example.org", "/es/1", "/a", "", "kept")
    assert url_filter.filter_urls(table.limit(0)).count() == 0


def test_trees_learn_from_labelled_urls(spark):
    # Made-up URLs: those to block have long numbers and parameters.
    def url(i, bad):
        return f"http://site{i % 9}.net/" + (f"{i * 7919:09}/{i:06}?a={i}&b=1&c=2" if bad else "news/" + "abcdefgh"[i % 8] * 3)

    labelled = spark.createDataFrame([(url(i, i % 2), i % 2) for i in range(300)], "url string, label int")
    asked = spark.createDataFrame([(i, url(i, i % 2)) for i in range(300, 400)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(asked, labelled=labelled).collect()}
    assert sum(got[i] == ("block" if i % 2 else "allow") for i in range(300, 400)) >= 95


def test_languages_of_known_and_unseen_words(documents):
    texts = {"en": "the house and the garden are green", "de": "das Haus und der Garten sind schön grün"}
    train = documents([(i * 2 + j, t, lang) for i in range(5) for j, (lang, t) in enumerate(texts.items())] + [(99, None, "en"), (98, "x", None)])
    model = language_id.fit(train)
    asked = documents([(1, "The gardens"), (2, "schönes Häuschen"), (3, None), (4, "12 ..."), (5, "the " * 50_000)])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(asked, model).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "en"]
    assert all(0 <= score <= 1 for _, score in got.values())
    judged = language_id.with_languages(asked.withColumnRenamed("source", "a.b").withColumnRenamed("n_chars", "score"), model)
    assert judged.columns == ["doc_id", "text", "lang", "a.b", "score"]
    assert {r.doc_id: r.lang for r in judged.collect()} == {1: "en", 2: "de", 5: "en"}
    assert {r.lang_pred for r in language_id.predict(asked, language_id.fit(train.limit(0))).collect()} == {"und"}


def test_texts_with_letters_stay_without_labelled_documents(documents):
    docs = documents([(1, "The gardens"), (2, "été"), (3, None), (4, "12 ..."), (5, "庭")])
    got = language_id.with_languages(docs, language_id.fit_on_documents(docs))
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 5]


def test_words_are_read_whole_and_numbers_are_none(documents):
    long_word = "ab" * 100 + "zz" * 100
    train = [(1, "zzzzzz zz " * 30, "xx"), (2, "ab " * 2 + "abab", "yy"), (3, "हिन्दी", "hi")] + [(10 + i, "common words " * 500, "en") for i in range(5)]
    model = language_id.fit(documents(train), language_words=3)
    assert {lang: sum(v[i] == max(v) for v in model.words.values()) > 0 for i, lang in enumerate(model.languages)} == dict.fromkeys(["en", "hi", "xx", "yy"], True)
    asked = documents([(1, "½ ²"), (2, "हिन्दी"), (3, "\u0301"), (4, "zz")])
    assert {r.doc_id: r.lang_pred for r in language_id.predict(asked, model).collect()} == {1: "und", 2: "hi", 3: "und", 4: "xx"}
    scores = language_id._Scores(model)
    assert (scores.score(long_word) != scores.score(long_word[:200])).any()


def test_search_equals_brute_force_with_ties_and_a_common_vector(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(vector_search, "SAMPLE_VECTORS", 60)
    monkeypatch.setattr(vector_search, "PIVOTS", 8)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)).round(1)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [1.0, None]), (940, [float("nan")])]
    whole = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {tuple(r) for r in vector_search.nearest_by_inner_product(whole.filter("vec_id % 20 = 0"), whole).collect()}
    known = np.floor(64 * vectors.astype("float32").astype("float64"))
    expected = set()
    for query in range(0, 400, 20):
        scores = known @ known[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:20]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert got == expected
    assert vector_search.nearest_by_inner_product(whole.limit(0), whole.limit(0)).count() == 0


def test_search_bounds_the_queries_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_QUERIES", 20, raising=False)
    apply = PandasCogroupedOps.applyInPandas

    def watched(self, solve, schema):
        def bounded(asked, held):
            assert len(asked) <= 60, "too many queries in a task"
            return solve(asked, held)

        return apply(self, bounded, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", watched)
    vectors = np.random.default_rng(6).integers(-9, 9, (300, 4)).astype("float64")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.nearest_by_inner_product(table, table, 3).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert got == {(i, at + 1): (int(j), int(scores[i, j])) for i, row in enumerate(best) for at, j in enumerate(row)}


def test_repeated_rows_of_a_query_are_one_query(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)] + [(0, [1.0, 0.0])] * 3 + [(0, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.nearest_by_inner_product(table.filter("vec_id = 0"), table, 3).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, -1), (1, 8, 8), (2, 2, -2), (2, 7, 7), (3, 3, -3), (3, 6, 6)]


def test_vectors_go_only_to_queries_that_need_them(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_QUERIES", 30)
    monkeypatch.setattr(vector_search, "PIVOTS", 40)
    met = spark.sparkContext.accumulator(0)
    apply = PandasCogroupedOps.applyInPandas

    def watched(self, solve, schema):
        def counted(asked, held):
            met.add(len(held))
            return solve(asked, held)

        return apply(self, counted, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", watched)
    rng = np.random.default_rng(7)
    ways = np.eye(8)[np.arange(400) % 8] * 100  # eight bundles of vectors at right angles
    vectors = (ways + rng.integers(-3, 4, (400, 8))).astype("float64")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = {(r.query_id, r["rank"]): r.score for r in vector_search.nearest_by_inner_product(table, table, 5).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = -np.sort(-scores, axis=1)[:, :5]
    assert got == {(i, at + 1): int(score) for i, row in enumerate(best) for at, score in enumerate(row)}
    # 400 queries fill 14 parts or more; copying all vectors to each would make 5,600 of them.
    assert met.value < 2000
