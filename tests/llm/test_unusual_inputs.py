"""Single inputs that are far from usual stay harmless: deep or broken markup, repeated words, clashing columns (all made up here)."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import new_passages
from ladderlake.llm import language, tokens
from ladderlake.llm.decontaminate import benchmark_overlaps
from ladderlake.llm.html import PATH_SIZE, WORD_SIZE, Labeller, blocks
from ladderlake.llm.mixing import interleave
from ladderlake.llm.tables import first_by_hash


@pytest.mark.parametrize("html, n", [
    ("<div>" * 16_000, 0), ("<div>x" * 16_000, 16_000), ("".join(f"<div class=c{'abcdefgh'[i % 8] * (i % 40)}>y" for i in range(16_000)), 16_000),
    ("<div " * 16_000, 0), ('<p a="' * 16_000, 0), ("<div>a" * 9_000 + "</p>" * 9_000, 9_000), ("<svg a='1' b='2' " * 4_000 + ">x</svg>", 0)])
def test_deep_and_broken_markup_takes_no_time(html, n):
    start = time.perf_counter()
    assert len(blocks(html)) == n
    assert time.perf_counter() - start < 5


def test_quotes_and_inline_elements():
    page = "<p title=it's>one</p><p>one <ins>two</ins> three</p><a b='x>y'>q</a><div class='a b'><p>r</div>s"
    assert [b.text for b in blocks(page)] == ["one", "one two three", "q", "r", "s"]
    paths = [b.path for b in blocks("<div class=a><p>x</p><div>y</div></div>z")]
    assert paths[2] == 0 and paths[0] | paths[1] == paths[0] != paths[1]  # y: no new names; x: one more


def test_labels_of_a_page_do_not_depend_on_pages_beside_it():
    rng = np.random.default_rng(1)
    pages = [rng.random((n, PATH_SIZE + WORD_SIZE + 5), np.float32) for n in (3, 5_000, 0, 40, 1)]
    together = Labeller().chances(pages)
    for page, found in zip(pages, together):
        assert np.allclose(Labeller().chances([page])[0], found, atol=1e-5) and len(found) == len(page)


def test_repeated_words_give_few_passages(spark):
    docs = spark.createDataFrame([(1, "x " * 10_000), (2, "x " * 5), (3, "a b c d e f g h i j k l m n o p " + "x " * 13)], "doc_id int, text string")
    items = spark.createDataFrame([(1, "x " * 1_000), (1, "a b c d e f g h i j k l m n o p"), (2, None)], "item_id int, text string")
    start = time.perf_counter()
    got = sorted(tuple(r) for r in benchmark_overlaps(docs, items).select("doc_id", "item_id", "first_word", "n_words", "item_words").collect())
    assert time.perf_counter() - start < 60
    assert [r[2:] for r in got if r[0] == 3] == [(0, 16, 16), (16, 13, 1_000)]
    ones = [r for r in got if r[0] == 1]
    assert len(got) == len(ones) + 2 and 10 <= len(ones) <= 20 and sum(r[3] for r in ones) > 9_900


def test_mixing_replaces_columns_of_its_own_names(spark):
    docs = spark.createDataFrame([(i, f"s{i % 2}", "old", "old") for i in range(50)], "doc_id int, source string, slot string, Position string")
    got = interleave(docs.unionByName(docs.limit(1)))
    assert got.columns == ["doc_id", "source", "slot", "position"] and got.where("slot >= 0").count() == 51


def test_repeats_are_cut_without_character_counts(spark):
    rng = random.Random(1)
    passage = " ".join(str(rng.random()) for _ in range(60))
    docs = spark.createDataFrame([(1, passage), (2, f"\n\t{passage}\n"), (3, f"kept {passage}")], "doc_id int, text string")
    assert {r.doc_id: r.text.strip() for r in new_passages(spark, docs, "").collect()} == {1: passage, 3: "kept"}


def test_a_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(5_000).withColumn("x", F.lit(1))
    samples = [{r.id for r in first_by_hash(rows.repartition(n), "id", 50).collect()} for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert first_by_hash(rows.limit(0), "id", 5).count() == 0 and first_by_hash(rows.limit(3), "id", 5).count() == 3


def odd_text(rng, n):
    """Words, long runs of letters, runs of spaces, marks of sentencepiece and characters beyond 16 bits."""
    return "".join(rng.choice(["a ", "the ", " ", "  ", "b" * 90, "\u2581", "12,", "\n", "É", "漢字", "😀 "]) for _ in range(n))


def test_long_texts_are_counted_in_stretches(monkeypatch):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder, count, rng = SentencePieceProcessor(model_file=path), tokens._sentencepiece(path), random.Random(3)
    monkeypatch.setattr(tokens.stretches, "__defaults__", (40,))
    texts = [odd_text(rng, n) for n in (0, 1, 5, 50, 200, 400)] + [" " * 200, "a" * 200 + " " * 200, " " * 90 + "a b" * 50]
    assert len(list(tokens.stretches(texts[5]))) > 5
    assert count(texts) == [len(coder.encode(t)) for t in texts]


def test_long_texts_have_the_same_letters_in_pieces(monkeypatch):
    rng = random.Random(4)
    texts = [odd_text(rng, n) for n in (300, 3, 0, 500)]
    whole = [np.sort(np.concatenate(language._grams([t])[0])) for t in texts]
    pieces = [[] for _ in texts]
    for some, owner in language._in_pieces(texts, 50):
        grams, rows, _ = language._grams(some)
        for gram, row in zip(grams, rows):
            for i in range(len(texts)):
                pieces[i].append(gram[owner[row] == i])
    assert all(np.array_equal(w, np.sort(np.concatenate(p))) for w, p in zip(whole, pieces))
