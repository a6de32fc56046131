"""Text operators against brute force, on small rows made up here: nulls, empty and odd texts, copies, clashing names."""

from __future__ import annotations

import itertools
import os
import random
import re
import string
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import no_benchmark_text
from ladderlake.llm import html, jaccard
from ladderlake.llm.decontaminate import benchmark_overlaps
from ladderlake.llm.fingerprints import hashes, likeness, winnow
from ladderlake.llm.jaccard import near_duplicates
from ladderlake.llm.language import identify_languages, learn_profiles
from ladderlake.llm.licenses import scan_licenses
from ladderlake.llm.mixing import interleave, order
from ladderlake.llm.repeats import without_repeats
from ladderlake.llm.tokens import token_counts
from ladderlake.llm.urls import Rule, judge_urls, labelled_by_words, with_host_and_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, source string, name string, id long, part int"


def made_up_texts() -> list:
    """Random words, edited copies, shared passages, runs of one word, and texts that are null, empty or white space."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 5))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = text(30), [None, "", "  \n", "one", "One two", "x " * 40, "x " * 41, " lead and trail  "]
    for _ in range(12):
        base = text(rng.randint(5, 200)).split()
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append((" " if rng.random() < 0.7 else "\n\t").join(copy).title())
        texts.append(f"{text(20)} {passage}\n{text(9)}")
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "clash", -i, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("n, percent, exact", [(3, 90, False), (5, 80, False), (5, 80, True), (1, 50, True)])
def test_near_duplicates_equal_all_pairs(docs, texts, n, percent, exact):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {k: new if g == old else g for k, g in group.items()}
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(docs, n=n, percent=percent, exact=exact).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("rows_per_batch", [1, 3, 4, 50])
def test_sets_of_a_very_common_part_are_all_joined(monkeypatch, rows_per_batch):
    monkeypatch.setattr(jaccard, "COMPARED", 5)
    parts = [1] * 2 + [2] * 15 + [3] * 2 + [4] * 9
    sketches = [bytes([i]) * jaccard.SKETCH for i in range(len(parts))]  # no two are alike
    table = pa.table({"part": parts, "id": range(len(parts)), "sketch": sketches})
    group = list(range(len(parts)))
    for b in jaccard._alike(90)(iter(table.to_batches(rows_per_batch))):
        for i, low in zip(*(c.to_pylist() for c in b.columns)):
            group = [group[low] if g == group[i] else g for g in group]
    assert len(set(group[2:17])) == len(set(group[19:])) == 1 and len(set(group)) == 6


@pytest.mark.parametrize("window", [1, 5, 13, 20])
def test_repeats_equal_a_search_of_every_window(docs, texts, window):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        want[i] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.kept_text or "")) for r in without_repeats(docs, window=window).collect()}
    assert got == want


def test_winnowing_keeps_the_last_minimum_of_every_window(spark, docs, texts):
    for r in winnow(docs, "text").collect():
        w = WORD.findall(texts[r.doc_id] or "")
        marks = [(m.hash, m.word) for m in r.fingerprint]
        assert [m[1] for m in marks] == sorted({m[1] for m in marks})
        places = [m[1] for m in marks]
        assert all(any(s <= p < s + 4 for p in places) for s in range(max(1, len(w) - 5))) if w else not marks
        if w == ["x"] * len(w) and len(w) > 6:  # all hashes are equal: the last one of each window
            assert places == list(range(3, len(w) - 2))
    pair = spark.createDataFrame([("a b c d e f g", "a b c d e f g"), ("a b c d", "p q r s"), (None, "")], "a string, b string")
    both = winnow(winnow(pair, "a", "x"), "b", "y").select(likeness(hashes("x"), hashes("y")))
    assert [r[0] for r in both.collect()] == [1.0, 0.0, 1.0]


def test_benchmark_passages_are_found_with_exchanged_words(spark):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n))
    items = [(k, text(40)) for k in range(5)] + [(5, "tiny item here"), (6, None), (7, "")]
    changed = items[2][1].split()
    changed[13], changed[27] = "other", "words"
    docs = [(1, f"{text(50)} {items[0][1].upper()}! {text(9)}"), (2, " ".join(changed)), (3, text(300)), (4, None), (5, ""),
            (6, f"{text(3)} Tiny item, here. {text(3)}"), (7, " ".join(items[1][1].split()[:8]) + " " + text(20))]
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words, r.n_same) for r in got) == [
        (1, 0, 50, 40, 40), (2, 2, 0, 40, 38), (6, 5, 3, 3, 3)]


def test_exchanged_words_near_the_ends_hide_no_passage(spark):
    rng = random.Random(2)
    words = lambda n: ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n)]
    items = {n: words(n) for n in (15, 16)}
    docs, want = [], set()
    for n, item in items.items():
        for pair in itertools.combinations(range(n), 2):
            copy = [f"changed{k}" if k in pair else w for k, w in enumerate(item)]
            want.add((len(docs), n, n - 2))
            docs.append((len(docs), " ".join(words(5) + copy + words(5))))
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id int, text string"))
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    assert found == {x[:2] for x in want}


def test_very_short_benchmark_items_drop_no_documents(spark, tmp_path):
    copied = "nine words that stand in the benchmark just so"
    spark.createDataFrame([(1, "yes"), (2, copied)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Yes, it rains."), (2, f"He wrote: {copied}."), (3, "no")], "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).collect()
    assert sorted((r.doc_id, r.item_id, r.evident) for r in found) == [(1, 1, False), (2, 2, True)]
    assert sorted(r.doc_id for r in no_benchmark_text(spark, docs, str(tmp_path)).collect()) == [1, 3]


def test_licences(spark):
    docs = [(1, "Released under the MIT License. CC-BY, cc by"), (2, "All  rights\nreserved"), (3, "cc, then by"), (4, None), (5, "")]
    got = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: (9, 2, 5, 7, "cc-by", "cc-by,mit"), 2: (3, 1, 0, 0, "reserved", "reserved"),
                   3: (3, 0, None, None, "", ""), 4: (0, 0, None, None, "", ""), 5: (0, 0, None, None, "", "")}


def test_token_counts_equal_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(coder.encode(t or ""))) for i, t in texts.items()}


def test_languages(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog sat on the mat", "en"), ("der hund und die katze", "de")] * 20)]
    odd = [(90, None, None), (91, "", "en"), (92, "123 ...", None), (93, "the dog", None), (94, "漢字", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_profiles(docs)).collect()}
    assert [got[i] for i in (0, 1, 90, 91, 92, 93)] == ["en", "de", "und", "und", "und", "en"] and got[94] in ("en", "de")
    nothing = learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def exact_shares(blocks: list, weights: list):
    """Each source's blocks after every slot if slots could be divided by weight among the sources that have some left."""
    weights, done = [Fraction(w) for w in weights], [Fraction(0)] * len(blocks)
    for _ in range(sum(blocks)):
        slot = Fraction(1)
        while slot:
            left = [k for k, n in enumerate(blocks) if done[k] < n]
            total = sum(weights[k] for k in left)
            step = min(slot, *((blocks[k] - done[k]) * total / weights[k] for k in left))
            for k in left:
                done[k] += step * weights[k] / total
            slot -= step
        yield done


@pytest.mark.parametrize("blocks, weights", [
    ([1500] * 3, [1.0] * 3), ([1070, *[112] * 19], [9.5, *[1.0] * 19]), ([3000, 4], [0.999, 0.001]),
    ([300, 200, 100, 7, 1, 0], [0.1, 0.7, 0.3, 2.0, 0.01, 1.0])])
def test_every_source_stays_within_a_block_of_its_weight(blocks, weights):
    seen = [0] * len(blocks)
    for k, exact in zip(order(blocks, weights), exact_shares(blocks, weights), strict=True):
        seen[k] += 1
        assert all(abs(n - x) < 1 for n, x in zip(seen, exact))
    assert seen == blocks


def test_mixed_documents_keep_to_the_order_of_sources(spark, docs):
    got = interleave(docs, block=2).collect()
    assert len({r.position for r in got}) == len(got) == docs.count()
    assert interleave(docs.limit(0)).count() == 0
    many = spark.range(9000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', if(id % 7 = 0, 'b', 'c')) as source")
    rows = sorted(interleave(many, {"a": 1.0, "b": 0.5, "c": 2.0}, block=4).collect(), key=lambda r: r.position)
    sizes = [sum(r.source == k for r in rows) for k in "abc"]
    want = ["abc"[k] for k in order([-(-n // 4) for n in sizes], [1.0, 0.5, 2.0])]
    assert len({r.doc_id for r in rows}) == len({r.position for r in rows}) == 9000
    assert [k for k, _ in itertools.groupby((r.slot, r.source) for r in rows)] == list(enumerate(want))


def test_any_number_of_sources_is_mixed(spark):
    sites = spark.range(4500).selectExpr("id as doc_id", "concat('site', id % 1500) as source")
    rows = interleave(sites, block=2).collect()
    assert len({r.doc_id for r in rows}) == len({r.position for r in rows}) == 4500
    assert {r.slot for r in rows} == set(range(3000))
    with pytest.raises(ValueError, match="without a weight"):
        interleave(sites, {"site1": 1.0})


def test_urls(spark):
    urls = ["http://WWW.x.net/a?q#f", "x.net/a", None, "https://example.net/en/1", "http://a.org/fr/", "http://net", "http://spam-farm.com/x/y"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, label string")
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("allow", "org", "/fr/")]
    labelled = labelled_by_words(with_host_and_path(pages.where("url is not null")))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, labelled).collect()}
    assert got[0] == ("www.x.net", "/a", "net/", "block") and got[1][:3] == got[2][:3] == ("", "", None)
    assert got[3][2:] == ("example.net/en/", "allow") and got[4][2:] == ("org/fr/", "allow") and got[5][:3] == ("net", "", None)


def test_blocks_and_gradients_of_the_labeller():
    page = "<div class='menu'><a href=x>Home</a></div><article><p>A &amp; <b>b\n c<p>d<script>x('<p>')</script><!-- n --></article>t"
    assert [b.text for b in html.blocks(page)] == ["Home", "A & b c", "d", "t"]
    assert html.blocks("") == [] and html.Labeller().chances([np.zeros((0, 1), np.float32)])[0].size == 0
    model, rng = html.Labeller(), np.random.default_rng(0)
    model.weights = [w.astype(float) for w in model.weights]
    x = rng.normal(size=(4, 2, html.PATH_SIZE + html.WORD_SIZE + 5))
    mask, y = np.array([[1, 1], [1, 1], [1, 0], [1, 0]], bool), rng.integers(0, 2, (4, 2)).astype(float)

    def loss() -> float:
        z = (model._both(x, mask) @ model.weights[4])[..., 0]
        return float(((np.log1p(np.exp(z)) - y * z) * mask).sum() / mask.sum())

    for w, g in zip(model.weights, model.gradients(x, mask, y)):
        at = np.unravel_index(int(np.abs(g).argmax()), g.shape)
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - g[at]) < 0.02 * abs(g[at]) + 1e-4
        w[at] += 1e-3


def test_text_after_a_self_closed_svg_is_kept():
    page = "<p>a<svg class='x>y' viewBox=\"0 0 1 1\" />b</p><svg/><p>c</p><svg><path d='M0'/><text>no</text></svg><p>d</p>"
    assert [b.text for b in html.blocks(page)] == ["ab", "c", "d"]
    assert [b.text for b in html.blocks("<p>a</p><svg width='1'><path/>no")] == ["a"]


def test_main_texts_of_made_up_pages(spark):
    words = [a + b for a in "mnprst" for b in ("ala", "ero", "ibu", "ona")]
    pages = [(1, "<nav><a href=x>home</a></nav><article><h1>Mala nero</h1><p>Pibu rona mala.</p></article><footer>terms</footer>"), (2, None), (3, "")]
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = {r.page_id: r.text for r in html.main_texts(df, vocabulary=words).collect()}
    assert got == {1: "Mala nero\n\nPibu rona mala.", 2: "", 3: ""}
