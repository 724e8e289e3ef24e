"""Vector, page, mixing, sharding and language operators on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpanel.llm.grid_dedup import near_duplicate_vectors
from gridpanel.llm.language_id import identify_languages
from gridpanel.llm.main_text import best_run, extract_main_text, main_text
from gridpanel.llm.mixing import mix_sources
from gridpanel.llm.multi_index import nearest_vectors
from gridpanel.llm.sharding import shard_documents

ODD_VECTORS = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] + [1.0] * 7, 1), (904, [1.0] * 8, None), (905, [float("inf")] + [1.0] * 7, 1)]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + draw.normal(size=8) * 0.25).astype(np.float32).tolist(), i % 3) for i in range(300)]
    return rows + [(300 + i, rows[0][1], 0) for i in range(20)]


def as_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vector_groups_equal_brute_force(spark, vectors):
    got = {r.vec_id: r for r in near_duplicate_vectors(as_table(spark, vectors + ODD_VECTORS)).collect()}
    rows = np.array([v for _, v, _ in vectors], float)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.array([p for _, _, p in vectors])
    near = (units @ units.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.minimum(group, np.where(near, group, 10**6).min(axis=1))
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), group[i], group[i] == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, *_ in ODD_VECTORS)
    assert near_duplicate_vectors(as_table(spark, [])).count() == 0


def test_small_tables_are_searched_whole(spark, vectors):
    got = nearest_vectors(as_table(spark, vectors + ODD_VECTORS), F.col("vec_id") % 20 == 0, neighbours=5).collect()
    rows = {i: np.array(v, float) for i, v, _ in vectors} | {904: np.ones(8)}
    for asked in (i for i in rows if i % 20 == 0):
        score = {i: float((v * rows[asked]).sum()) for i, v in rows.items() if i != asked}
        want = sorted(score, key=lambda i: (-score[i], i))[:5]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == asked), key=lambda r: r["rank"])] == want
    assert nearest_vectors(as_table(spark, []), F.lit(True)).count() == 0


PAGE = """<html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body>
<div class="top-nav"><a href="/">Home</a> <a href="/n">News</a></div><div id="cookie-notice">We use cookies</div>
{open}<h1>Big &amp; small</h1><p>First  <b>li</b>ne of the article,<br>with a break and many more words.</p>
<div class="advert">Buy now</div><p>Second part has several plain words too.{close}
<form><input name=q>Search here</form><div class="comments"><p>Reader says no</p></div><footer>&copy; us</footer></body></html>"""
ARTICLE = "Big & small\n\nFirst line of the article, with a break and many more words.\n\nSecond part has several plain words too."


def test_articles_are_found_with_and_without_marks(spark):
    pages = [PAGE.format(open="<article>", close="</article>"), PAGE.format(open="<div>", close="</div>"), None, "", "<p>", "plain a < b"]
    got = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "text int, html string"), output="found").orderBy("text").collect()
    assert [r.found for r in got] == [ARTICLE, ARTICLE, "", "", "", "plain a < b"]
    assert extract_main_text(spark.createDataFrame([], "text int, html string")).count() == 0


def test_text_before_a_long_dropped_block_is_kept(spark):
    # Made-up page: the form has more words than the heading and lead before it.
    lead, body = " ".join(["lead"] * 10), " ".join(["body"] * 100)
    page = f"<body><div><h1>Heading</h1><p>{lead}</p><form>{'join our letter ' * 10}</form><div class='advert'>{'buy ' * 30}</div><p>{body}</p></div></body>"
    marked = PAGE.format(open="<article>", close="</article>")
    got = extract_main_text(spark.createDataFrame([(0, page), (1, marked)], "id int, html string")).where("id = 0").first()
    assert got.text == f"Heading\n\n{lead}\n\n{body}"


def test_wrappers_named_after_side_matter_keep_their_article():
    # Made-up pages: the layout's name holds a word that also names menus and the like.
    weights, text, talk = {"": 1.0, "div": -0.5, "p": -0.5}, " ".join(["body"] * 40), f"<p>{'I disagree ' * 60}</p>"
    side = f'<div class="menu">Home</div><div id="comments">{talk}</div>'
    for wrapper in ('div class="page has-sidebar"', 'div id="content-with-menu"', 'div role="complementary"'):
        for tag in ("article", "main", "div"):
            assert main_text(f"<body><{wrapper}><{tag}><p>{text}</p></{tag}>{side}</div></body>", weights) == text
            assert main_text(f"<body><{wrapper}><{tag}><p>{text}</p></{tag}></div>{side}</body>", weights) == text
    teaser = '<div class="related"><article>Read this too</article></div>'
    assert main_text(f'<body><div class="with-menu"><article>{text}</article></div>{teaser}</body>', weights) == text
    assert text in main_text(f'<body><div class="with-menu"><p>{text}</p></div>{teaser}</body>', weights)


def test_best_run_equals_trying_all():
    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.randrange(-4, 5) for _ in range(draw.randrange(12))]
        start, end = best_run(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))])


def test_mixture_follows_weights_and_passes_shortages_to_siblings(spark):
    # The target is 3000 tokens for each domain. b/de is short even when read twice; b/en takes over.
    rows = [(i, "a", "en", 1) for i in range(4000)] + [(i, "b", "en", 1) for i in range(4000, 5900)] + [(i, "b", "de", 1) for i in range(5900, 6000)]
    docs = spark.createDataFrame([*rows, (6000, None, None, None)], "doc_id long, path string, lang string, tokens long")
    levels = {"budget": F.col("path"), "weight": F.col("lang")}
    got = mix_sources(docs, levels, F.col("tokens"), {}, max_epochs=2)
    assert got.columns == [*docs.columns, "copies"]
    used = {(r.path, r.lang): r.n for r in got.groupBy("path", "lang").agg(F.sum(F.col("copies") * F.col("tokens")).alias("n")).collect()}
    assert used == {("a", "en"): 3000, ("b", "en"): 2800, ("b", "de"): 200}
    again = mix_sources(docs.repartition(7), levels, F.col("tokens"), {}, max_epochs=2)
    assert got.exceptAll(again).isEmpty()
    only = mix_sources(docs, levels, F.col("tokens"), {"a": 0.0}, share=0.1, max_epochs=2).agg(F.min("path"), F.sum("copies")).first()
    assert only[0] == "b" and 598 <= only[1] <= 600
    assert mix_sources(docs.limit(0), levels, F.col("tokens"), {"a": 2.0}).count() == 0


def test_shards_keep_rows_when_one_is_added(spark):
    docs = spark.createDataFrame([(i, "é" if i % 2 else None) for i in range(5000)] + [(7, "x"), (None, "y")], "doc_id long, text string")
    got = shard_documents(docs, 16, rows_per_run=50).collect()
    grown = {r.doc_id: r.shard for r in shard_documents(docs, 17).collect()}
    assert all(r.grown_shard in (r.shard, 16) and r.grown_shard == grown[r.doc_id] for r in got)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(16)) and all(abs(n - 5002 / 16) < 6 * math.sqrt(5002 / 16) for n in sizes.values())
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r.size for r in got} == {1, 2, 3}
    assert shard_documents(docs.limit(0), 16).count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each has its own syllables.
    draw, parts = random.Random(2), {"aa": ["ba", "ko", "ti"], "bb": ["zu", "xe", "wy"]}
    rows = []
    for i in range(400):
        language = "aa" if i % 4 else "bb"
        text = " ".join("".join(draw.choices(parts[language], k=3)) for _ in range(draw.randrange(3, 40)))
        rows.append((i, text, language if i < 200 else None, f"h{i % 5}"))
    odd = [(1000, None, "aa", None), (1001, "", None, None), (1002, "一十" * 200, None, "h1"), (None, rows[1][1], None, None)]
    docs = spark.createDataFrame(rows + odd, "read int, text string, declared string, host string")
    got = {r.read: r for r in identify_languages(docs, "read", declared=F.col("declared"), host=F.col("host")).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].language == ("aa" if i % 4 else "bb") and got[i].accepted for i in range(400))
    assert [got[i].accepted for i in (1000, 1001, 1002, None)] == [False, False, False, True]
    assert identify_languages(docs.limit(0), "read").count() == 0


def test_rarely_declared_languages_are_known_in_large_tables(spark):
    # Made-up texts: eight of 12,000 are each the only one in their language and script.
    draw, starts = random.Random(6), (0x3B1, 0x430, 0x561, 0x5D0, 0x628, 0x915, 0x10D0, 0xAC00)
    rows = [(i, " ".join("".join(draw.choices(["ba", "ko", "ti"], k=3)) for _ in range(8)), "aa") for i in range(12_000)]
    for n, start in enumerate(starts):
        rows[700 + 1500 * n] = (700 + 1500 * n, " ".join("".join(chr(start + draw.randrange(6)) for _ in range(5)) for _ in range(30)), f"r{n}")
    got = identify_languages(spark.createDataFrame(rows, "doc_id int, text string, declared string"), declared=F.col("declared"))
    assert got.where("NOT accepted").count() == 0
    assert {r.doc_id: r.language for r in got.where("language != 'aa'").collect()} == {700 + 1500 * n: f"r{n}" for n in range(len(starts))}


def test_texts_are_kept_when_no_row_declares_a_language(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, ""), (3, None), (None, "more words")], "doc_id int, text string")
    got = {r.doc_id: (r.language, r.accepted) for r in identify_languages(docs).collect()}
    assert got == {1: ("und", True), 2: ("und", False), 3: ("und", False), None: ("und", True)}
