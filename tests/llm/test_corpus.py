"""Corpus operators against brute force on small rows, with odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelake.llm.common import marked
from tidelake.llm import language_model, mixing, neighbours, page_text, quality, segmentation, similar_texts, site_lines, token_files, tool_calls

DOCS = "doc_id long, text string, source string, size long"


def _folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Prose, copies, near copies, noise, a long text, and NULL, empty and blank ones."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(20, 120))) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", texts[2].replace(" ", "\n", 1), " ".join(draw.choices(words, k=9000))]
    texts += [None, "", " \n\t", "one two", "same " * 50, "# | # | # |" * 9, "a b ̇ ퟿"]
    return [(i, text, None if i % 9 == 0 else f"s{i % 3}", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_and_verdict(docs, none, rows):
    found = {r.doc_id: r for r in quality.apply_rules(docs).collect()}
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (found[key].n_words, found[key].n_repeat_words) == (len(words), len(covered))
    assert found[0].kept and not found[68].kept and not found[69].kept and not found[64].kept
    assert quality.apply_rules(none).count() == 0


def test_site_lines_drop_only_boilerplate(spark, none):
    pages = [(i, f"own text {i}\nSubscribe now \nmore {i}", "s", 0) for i in range(20)]
    pages += [(100 + i, "much copied page", "s", 0) for i in range(30)] + [(200, None, None, 0), (201, "", "s", 0)]
    found = {r.doc_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(pages, DOCS)).collect()}
    assert found[3].text == "own text 3\nmore 3" and found[3].n_dropped_lines == 1
    assert found[100].text == "much copied page" and found[200].text is None and len(found) == len(pages)
    assert site_lines.drop_site_lines(none).count() == 0


def test_site_lines_count_near_copies_once(spark):
    word = lambda *at: "w" + "x".join(map(str, at))
    story = [" ".join(word(line, i) for i in range(40)) for line in range(5)]
    pages = [(i, " ".join(word("own", i, j) for j in range(60)) + "\nSubscribe now", "s", 0) for i in range(20)]
    pages += [(100 + i, "\n".join([*story, f"read {i} times", "Subscribe now"]), "s", 0) for i in range(10)]
    found = {r.doc_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(pages, DOCS)).collect()}
    assert len(found) == len(pages) and all(r.n_dropped_lines == 1 for r in found.values())
    assert all(found[100 + i].text == "\n".join([*story, f"read {i} times"]) for i in range(10))


def test_mix_meets_capped_targets(spark, docs, none, rows):
    found = mixing.mix(docs).toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    total = found["size"].sum()
    per = found.fillna({"source": "~"}).groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert per.target.sum() == pytest.approx(total) and (per.target <= 3 * per["size"] + 1e-6).all()
    assert found.equals(mixing.mix(docs).toPandas())
    assert mixing.mix(none).count() == 0


def test_targets_equal_repeated_resharing(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 20), ("d", 400), (None, 3)]
    target, left, capped = {}, float(sum(n for _, n in sizes)), set()
    weights = {name: mixing.WEIGHTS[i % 3] for i, (name, _) in enumerate(sizes)}
    while True:
        free = [s for s in sizes if s[0] not in capped]
        share = {n: left * weights[n] / sum(weights[m] for m, _ in free) for n, _ in free}
        over = [(n, size) for n, size in free if share[n] > 3 * size]
        if not over:
            break
        for n, size in over:
            capped.add(n)
            target[n] = 3.0 * size
            left -= 3 * size
    frame = spark.createDataFrame(sizes, "source string, source_size long")
    for row in mixing.fill_targets(frame).collect():
        assert row.target == pytest.approx((target | share)[row.source] if row.source in capped else share[row.source])


def test_token_files_round_trip(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_folder("word_bpe_49k.json"))
    token_files.write_token_files(docs, f"{scratch}/orc", _folder("word_bpe_49k.json"), 1)
    start = 0
    for row, (key, text, *_) in zip(token_files.read_token_files(spark, f"{scratch}/orc").orderBy("doc_id").collect(), rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, list(row.ids)) == (key, start, ids)
        start += len(ids)


def test_language_model_base_and_gain(docs, none, rows):
    found = {r.doc_id: r for r in language_model.score_texts(docs, "doc_id % 5 > 0").collect()}
    tokens = {key: [*(text or "").encode().lower().split(), b" "] for key, text, *_ in rows}
    counts = Counter(word for key, words in tokens.items() if key % 5 for word in words)
    total = sum(counts.values())
    for key, words in tokens.items():
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[key].base_score == pytest.approx(base) and found[key].n_known == sum(w in counts for w in words)
        assert found[key].score < 0 and found[key].train_tokens == total
    assert language_model.score_texts(none, "true").count() == 0


def test_neighbours_reach_recall(spark):
    points = np.random.default_rng(1).standard_normal((600, 24))
    table = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (1, points[1].tolist())]
    found = neighbours.nearest(spark.createDataFrame(table, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own.vec_id))
        assert np.allclose(own.score, scores[own.vec_id]) and len(own) == 20
    assert hits >= 0.9 * 20 * 30 and found.query_id.nunique() == 30
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), "true").count() == 0


@pytest.mark.parametrize("size", [2, 10, 21])
def test_neighbours_in_small_tables_are_complete(spark, size):
    points = np.random.default_rng(size).standard_normal((size, 24))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, "true").collect()}
    assert found == {(a, b) for a in range(size) for b in range(size) if a != b}


def test_neighbours_of_a_vector_many_rows_share(spark):
    points = np.random.default_rng(2).standard_normal((300, 7))
    points[100:250] = points[7]
    table = [(i * 3, p.tolist()) for i, p in enumerate(points)]
    found = neighbours.nearest(spark.createDataFrame(table, "vec_id long, embedding array<double>"), "vec_id % 5 = 0", window=2.0)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    scores = (points[:, None] * points[None]).sum(2)
    for query in range(0, 300, 5):
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[query, i], i))[:20]
        assert [found[query * 3, rank + 1] for rank in range(20)] == [(i * 3, scores[query, i]) for i in best]
    assert len(found) == 60 * 20


def test_similar_texts_lose_no_link(docs, none, rows):
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    found = {r.doc_id: r for r in similar_texts.similar_texts(docs).collect()}
    for key, own in sets.items():
        linked = [k for k, other in sets.items() if k != key and (own == other or len(own & other) >= 0.8 * len(own | other))]
        assert found[key].n_links == len(linked) and found[key].class_id == min([key, *linked])
    assert similar_texts.similar_texts(none).count() == 0


def test_one_of_each_class_is_kept_with_null_and_repeated_keys(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a"), "s", 1), (None, text("b"), "s", 1), (None, text("b"), None, 1), (3, text("b") + " end", "s", 1)]
    rows += [(5, text("c"), "s", 1)] * 3 + [(5, text("c") + " end", "s", 1), (5, text("d"), "s", 1), (None, None, "s", 1)]
    found = [(r.doc_id, (r.text or "-")[0]) for r in similar_texts.keep_one(spark.createDataFrame(rows, DOCS)).collect()]
    assert Counter(found) == Counter([(None, "a"), (3, "b"), (5, "c"), (5, "d"), (None, "-")])


def test_segmentations_are_distinct_and_decode(docs, none, rows):
    model = _folder("piece_bpe_32k.model")
    samples = segmentation.decode(segmentation.encode_samples(docs, model, k=3), model).collect()
    texts = {key: text or "" for key, text, *_ in rows}
    assert all(s.text == texts[s.doc_id] and s.log_inclusion <= 0 for s in samples)
    assert len({(s.doc_id, tuple(s.ids)) for s in samples}) == len(samples) > 3 * 60
    lattice = segmentation.Lattice(model, 1.0)
    every = lattice.sample(["reason"], 1000, [np.random.default_rng(1)])[0]
    assert sum(np.exp(log) for _, log, *_ in every) == pytest.approx(1)
    assert segmentation.encode_samples(none, model).count() == 0


def test_segmentations_cross_the_borders_of_the_best_one():
    lattice = segmentation.Lattice(_folder("piece_bpe_32k.model"), 1.0)
    names = {lattice.model.id_to_piece(i) for i in range(lattice.model.get_piece_size())}

    def ways(word):
        return [()] if not word else [(word[:i], *more) for i in range(1, len(word) + 1) if word[:i] in names for more in ways(word[i:])]

    for word in ("dornest", "unseated", "a"):
        found = lattice.sample([word], 5000, [np.random.default_rng(1)])[0]
        paths = {tuple(lattice.model.id_to_piece(int(i)) for i in ids) for ids, *_ in found}
        assert paths == set(ways("\u2581" + word)) and len(paths) == len(found)
        assert sum(np.exp(log) for _, log, *_ in found) == pytest.approx(1)


def test_segmentations_come_as_often_as_their_chance():
    lattice = segmentation.Lattice(_folder("piece_bpe_32k.model"), 1.0)
    chance = {tuple(ids): np.exp(log) for ids, log, *_ in lattice.sample(["on it"], 5000, [np.random.default_rng(1)])[0]}
    assert sum(chance.values()) == pytest.approx(1)
    pairs = lattice.sample(["on it"] * 8000, 2, [np.random.default_rng(i) for i in range(8000)])
    first, second = (Counter(tuple(pair[i][0]) for pair in pairs) for i in (0, 1))
    for path, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert abs(first[path] / 8000 - p) < 0.025 and abs(second[path] / 8000 - after) < 0.025


def test_segmentations_keep_spaces_and_line_ends():
    lattice = segmentation.Lattice(_folder("piece_bpe_32k.model"), 1.0)
    texts = ["a\nb", "a\n\nb c", "a \nb", "\na", "a\n", " a", "a ", "a  b", "\n", " ", "\n a", "a\n  b", "a\tb\r\nc", "x\u2581y", "\U0001F9FF\ud7fbé\u0307 ﬁ\nߐ", ""]
    for text, paths in zip(texts, lattice.sample(texts, 3, [np.random.default_rng(i) for i in range(len(texts))])):
        expected = lattice.model.decode(lattice.model.encode(text))
        assert paths and all(lattice.model.decode(ids.tolist()) == expected for ids, *_ in paths), repr(text)


def test_page_text_keeps_the_article(spark):
    head = "<html><head><title>T</title><script>x='<p>'</script></head><body><nav>Home</nav>"
    article = "<article><header><h1>Title</h1></header><p>One &amp;amp; <b>two</b><br>three<p>Four<div class='comments'>no</div></article>"
    again = "<p>please read the terms of this site before you go on</p>"
    pages = [(i, f"http://h/{i}", f"{head}{again}<p>w{i}a w{i}b</p>") for i in range(6)]
    pages += [(10, "http://x/1", head + article + "<footer>f"), (11, None, None), (12, "http://x/2", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[10] == "Title\nOne &amp; two three\nFour" and found[11] == found[12] == ""
    assert found[3] == "w3a w3b"


def test_page_blocks_resume_after_hidden_elements():
    cases = {
        "<article><p>One <a class='share'>Tweet <a>x</a></a></a>two<p>Three</article>": "One two|Three",
        "<article><p class='ad'>Buy<p>One</p><article class='comment'>Nice</article><p>Two</article>": "One|Two",
        "<article><div><span class='promo'>Buy</div><p>One</p></article>": "One",
        "<div class='layout has-sidebar'><article>One</article></div>": "One",
        "<article class='post no-comments'>One</article>": "One",
        "<main class='page with-banner'><p>One</main>": "One",
        "<div class='sidebar'><article class='share'>One</article></div>": "One",
        "<div class='sidebar'><article>Teaser</article></div><article>One</article>": "One",
        "<article>One<p hidden>No</p><div style='color:red; display: none'>No</div><p title='hidden text'>Two</article>": "One|Two",
        "<article>One <span hidden>no</span>two</article>": "One two",
        "<article><div class='widget'><div>a</div><p>b</div>One<button>Go</button></article>": "One",
    }
    for page, text in cases.items():
        assert "|".join(text for zone, text in page_text.page_blocks(page) if zone == "main") == text


def test_tool_calls_link_order_and_validate(spark):
    schema = {"f": {"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"]}}
    calls = [(1, "a", None, "f", '{"n": 1}'), (1, "b", "a", "f", '{"n": "x"}'), (1, "c", "b", "g", "{}"), (1, "d", "e", "f", "{bad"),
             (1, "e", "d", "f", '{"n":2}'), (1, None, None, "f", "{}"), (1, "a", None, "f", '{"n": 1}')]
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([("a", "ok"), ("b", None), ("z", "?")], "call_id string, content string")
    found = {r.call_id: r for r in tool_calls.link_calls(frame, results, schema).collect()}
    assert [found[k].level for k in "abcde"] == [0, 1, 2, None, None]
    assert found["a"].json == '{"arguments":{"n":1},"id":"a","name":"f","result":"ok"}' and not found["a"].errors
    assert found["b"].errors == ["$.n: not integer"] and "name: unknown tool" in found["c"].errors
    assert "arguments: not JSON" in found["d"].errors and "parent: in a cycle" in found["e"].errors


def test_site_lines_drop_long_footers_of_short_pages(spark):
    word = lambda *at: "w" + "x".join(map(str, at))
    footer = [" ".join(word("foot", line, i) for i in range(50)) for line in range(4)]
    pages = [(i, "\n".join([" ".join(word("own", i, j) for j in range(15)), *footer]), "s", 0) for i in range(200)]
    found = site_lines.drop_site_lines(spark.createDataFrame(pages, DOCS)).collect()
    assert len(found) == 200 and all(r.n_dropped_lines == 4 and len(r.text.split()) == 15 for r in found)


def test_site_lines_keep_pages_copied_with_a_changed_word(spark):
    word = lambda *at: "w" + "x".join(map(str, at))
    story = [[word(line, i) for i in range(10)] for line in range(8)]
    pages = [(i, " ".join(word("own", i, j) for j in range(60)), "s", 0) for i in range(40)]
    for i in range(20):
        copy = [list(line) for line in story]
        copy[i % 8][i % 10] = word("changed", i)
        pages.append((100 + i, "\n".join(" ".join(line) for line in copy), "s", 0))
    found = site_lines.drop_site_lines(spark.createDataFrame(pages, DOCS)).collect()
    assert {r.doc_id: r.text for r in found} == {key: text for key, text, *_ in pages}


def test_stages_keep_columns_with_the_names_they_use(spark):
    names = ["size", "source_size", "target", "taken", "n_words", "kept", "base_failed", "n_dropped_lines", "site", "page", "lines", "doc", "_row"]
    text = "It is a truth that every plain page of prose holds some twenty different words or a few more than that."
    docs = spark.createDataFrame([(i, f"{text} {i}", "s") for i in range(12)], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit(name).alias(name) for name in names])
    for stage in (quality.keep_good, lambda d: site_lines.drop_site_lines(d, count=None), mixing.repeat_mix):
        found = stage(docs)
        assert found.columns == docs.columns
        rows = found.collect()
        assert len(rows) == 12 and all(row[name] == name for row in rows for name in names)


def test_marked_rows_hold_all_members(spark):
    members = spark.range(0, 3000, 7).select(F.xxhash64("id").alias("row"))
    rows = spark.range(3000).select("id", F.xxhash64("id").alias("row"))
    found = {r.id for r in marked(rows, "row", members).where("marked").collect()}
    assert set(range(0, 3000, 7)) <= found and len(found) < 429 + 0.1 * 3000
    assert marked(rows, "row", members.limit(0)).where("marked").isEmpty()
