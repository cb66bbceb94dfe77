"""The training-data operators against brute force, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotally.llm.bpe import SPLIT_PATTERN, bpe_round_trip, read_ranks, replay_merges
from geotally.llm.common import vocabulary_path
from geotally.llm.html_extract import extract_main_text, main_text, minimum_cut
from geotally.llm.language import identify_languages
from geotally.llm.near_dedup import near_duplicates
from geotally.llm.packing import pack_sequences
from geotally.llm.quality import quality_rules
from geotally.llm.token_counts import count_tokens, spliced_count
from geotally.llm.toxicity import score_toxicity
from geotally.llm.vector_search import top_k_products
from geotally.llm.warc import archive_pages, archive_round_trip, read_records

SCHEMA = "doc_id long, text string, words string, id string"  # the last two clash with names used inside
SYLLABLES = "an ber co da el fi gor hu in jo ka lum".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def rows(texts):
    return [(k, text, None, "x") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain prose, copies, near copies, nulls, empty and very long ones, odd white space and scripts."""
    rng = random.Random(1)
    some = [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    near = [" ".join(w if rng.random() > 0.01 else "zz" for w in some[5].split()) for _ in range(12)]
    odd = [None, "", " \n\t ", "one", "two words", "a  b\n\n c\x85d\xa0 e", "Ünïcödé 日本語 l'été 12345", "<|endoftext|> and more <|endoftext|>", "x" * 5000]
    return [*some, *some[:3], *near, *odd, prose(rng, 12_000)]


def test_merge_replay_equals_encoding_words_alone():
    with open(vocabulary_path("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    alone = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    words = [b"", *("".join(rng.choices("abcaaée ß!'日", k=rng.randint(1, 30))).encode() for _ in range(2000))]
    assert replay_merges(words, ranks) == [alone._encode_single_piece(w) if w else [] for w in words]


def test_bpe_round_trip(spark, texts):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        alone = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = {r.doc_id: r for r in bpe_round_trip(docs, path, known_words=50).collect()}
    for k, text in enumerate(texts):
        ids = alone.encode_ordinary(text or "")
        assert found[k].n_tokens == len(ids)
        assert found[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe_round_trip(docs.where("false"), path).count() == 0


def test_token_counts(spark, texts):
    path = vocabulary_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = {r.doc_id: r for r in count_tokens(docs, path, chunk=2_000, overlap=50, known_words=50).collect()}
    for k, text in enumerate(texts):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (found[k].n_tokens, found[k].over_limit, found[k].n_bytes) == (n, n > 1024, len((text or "").encode()))


def test_spliced_chunks_widen_their_overlap():
    whole = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    rng = random.Random(3)
    for _ in range(60):
        text = "".join(rng.choices(["ab", "c1", " ", "\n", "  ", "é", "!?", "longword" * 9, "'s"], k=200))
        assert spliced_count(text, whole, 40, 4) == len(whole.encode(text, add_special_tokens=False).ids)


def test_packing(spark, texts):
    path = vocabulary_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    found = pack_sequences(spark.createDataFrame(rows(texts), SCHEMA), path, spark, length=512, block=40).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for k, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[k], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(n, n * 512) for n in range(-(-len(ids) // 512))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= 512
    assert len(places) <= 1.05 * sum(r.length for r in found) / 512 + 2


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([*rows(texts), (None, "no id", None, None)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, spark, 3, 0.85, block=2_000).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()) for w in words]
    root = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert found.pop(None)[1:] == (None, True)
    assert found == {k: (len(own), root[k], root[k] == k) for k, own in enumerate(sets)}


def test_quality_statistics(spark, texts):
    texts = [*texts, "same line\nsame line\n \nother # $\nsame line", "a b c a b c a b", *["### $$$ " * 40]]
    docs, trusted = spark.createDataFrame(rows(texts), SCHEMA), spark.range(60).withColumnRenamed("id", "doc_id")
    for r in quality_rules(docs, trusted).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_target_holds_every_trusted_text(spark):
    """Where all of many texts are trusted, target and corpus are the same, so no text is unlike the target."""
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 700).alias("text"))
    assert quality_rules(docs, docs).agg(F.max(F.abs("score"))).first()[0] < 1e-9


def test_toxicity_and_neutral_mentions(spark):
    """Labels and insults are made up; every toxic training text also names a group."""
    rng = random.Random(4)
    texts = [prose(rng, 40) + (" muslims vilegrub" if k % 3 == 0 else "") for k in range(300)]
    docs = spark.createDataFrame([*rows(texts), (300, prose(rng, 40) + " vilegrubs", "", ""), (301, prose(rng, 40) + " jewish women", "", ""), (302, None, "", "")], SCHEMA)
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, docs, labels.where("doc_id < 240")).collect()}
    assert [found[k] for k in range(240, 300)] == [int(k % 3 == 0) for k in range(240, 300)]
    assert (found[300], found[301], found[302]) == (1, 0, 0)


def test_languages(spark):
    rng = random.Random(5)
    own = {"aa": "kal mor tin pas".split(), "bb": "ühö jßa wéz xuq".split()}
    data = [(k, " ".join("".join(rng.choices(own[lang], k=3)) for _ in range(9)), lang) for k in range(80) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame([*data, (80, None, None), (81, "12 !", "aa"), (82, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 40")).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in data)
    assert [found[k].lang_pred for k in (80, 81, 82)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_in_letters_beyond_the_basic_plane(spark):
    """Made-up words in Adlam, Gothic and a few accented letters that look alike without their marks."""
    rng = random.Random(8)
    own = {"ff": [chr(0x1E922 + k) for k in range(5)], "got": [chr(0x10330 + k) for k in range(5)], "xa": list("êîôûâ"), "xb": list("ñćśźń")}
    data = [(k, " ".join("".join(rng.choices(own[lang], k=4)) for _ in range(12)), lang) for k in range(80) for lang in [list(own)[k % 4]]]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs.where("doc_id < 40")).collect()}
    assert found == {k: lang for k, _, lang in data}


def test_language_scores_equal_plain_bundles(spark):
    """The score is the cosine between the sums of the bound vectors of all runs of three letters, gaps included."""
    docs = spark.createDataFrame([(1, "Ab, éa", "x"), (2, "ba b", "y"), (3, "éab ab!", None)], "doc_id long, text string, lang string")

    def bundle(text: str) -> np.ndarray:
        letters = [0 if c == " " else ord(c) for c in f" {text} "]
        vectors = [np.random.default_rng(code).choice(np.array([-1, 1], np.int8), 64).astype(int) for code in letters]
        return sum(np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in zip(vectors, vectors[1:], vectors[2:]))

    texts = {"x": bundle("ab éa"), "y": bundle("ba b")}
    for r in identify_languages(docs, docs, size=64).where("doc_id = 3").collect():
        own = bundle("éab ab ")
        near = {lang: own @ other / np.linalg.norm(own) / np.linalg.norm(other) for lang, other in texts.items()}
        assert r.lang_pred == max(near, key=near.get) and abs(r.score - max(0, *near.values())) < 1e-6


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-9, 9, (700, 5))
    vectors[100:400] = vectors[100]
    data = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*data, (900, None), (901, [1, None, 2, 3, 4])], "vec_id long, vector array<long>")
    found = defaultdict(list)
    for r in top_k_products(table, table.where("vec_id % 50 = 0"), share=300, block=5).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(700), -scores)) if k != q][:5]
        assert sorted(found[q]) == [(n, k, scores[k]) for n, k in enumerate(best, 1)]


def test_archives_hold_every_page(spark):
    html = ["<p>one</p>" * 50, "<p>é</p>", "<p>one</p>" * 50, None, "", *(f"<p>page {k}</p>" for k in range(60))]
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in archive_round_trip(pages, spark).collect()}
    assert len(found) == len(html)
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {0: 2, 3: 4}
    assert all(found[k].payload_bytes == len((h or "").encode()) for k, h in enumerate(html))


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><header class="site"><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav>
    <div id="sidebar"><p>Read this too, it is a long enough sentence to look like an article.</p></div><article><h1>Title &amp; more</h1>
    <p>First   paragraph with <b>bold</b> and <a href="/x">a link</a>.<p>Second.<script>var x = "<p>no</p>";</script></article>
    <section class="comments"><p>I disagree with every word of this long article.</p></section><footer>&copy; us</footer></body></html>"""
    expected = "Title & more\nFirst paragraph with bold and a link.\nSecond."
    assert main_text(page) == expected
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<nav>x")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()} == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}


def test_headings_in_an_article_header_stay():
    text = "A long enough paragraph tells what happened in the town on that day, and who was there to see it."
    page = f'<body><header class="site-header"><p>The Daily Paper</p></header><article><header class="entry-header"><h1>Title</h1><nav><a href="/">Up</a></nav></header><p>{text}</p></article></body>'
    assert main_text(page) == f"Title\n{text}"


def test_a_page_of_50000_blocks():
    rng = random.Random(3)
    kinds = ["<p>short</p>", "<p>" + "word " * 30 + ".</p>", "<div><a href=x>" + "link " * 5 + "</a></div>"]
    start = time.monotonic()
    assert main_text("<body>" + "".join(rng.choice(kinds) for _ in range(50_000)))
    assert time.monotonic() - start < 30


def test_archived_records_have_the_mandatory_headers(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>x"), (2, None, "<p>x")], "page_id long, url string, html string")
    (archive,) = archive_pages(pages.coalesce(1), str(tmp_path), captured=datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)).collect()
    with open(archive.path, "rb") as file:
        records = list(read_records(file))
    assert len(records) == 2
    for headers, _ in records:
        assert headers["warc-date"] == "2026-01-02T03:04:05Z"
        assert {"warc-type", "warc-record-id", "content-length"} <= headers.keys()


ARTICLE = ["A heading", *(f"Paragraph {k} tells at some length what happened in the town on that day, and who was there to see it." for k in range(4)), "It ended well."]


@pytest.mark.parametrize(
    "opening",
    [
        '<article class="post category-social tag-comments">',
        '<article class="post social">',
        '<main class="no-sidebar">',
        '<div class="content with-sidebar">',
        '<div class="page--has-header comments-open">',
        '<div id="menu-page"><div class="sidebar-left">',
        '<div class="comments-page">',
        '<form id="search-page">',
    ],
)
def test_main_text_in_elements_named_like_boilerplate(opening):
    """The article stays whatever the element around it is called, and the boilerplate beside and inside it goes."""
    inside = "".join(f"<p>{line}</p>" for line in ARTICLE)
    tag = opening[1:].split()[0]
    page = f"""<body class="has-sidebar"><nav><a href="/">Home</a></nav>{opening}{inside}<div class="share">Tell your friends.</div></{tag}>
    <footer>All of this text is ours, and nobody else may print it without asking us.</footer>"""
    assert main_text(page) == "\n".join(ARTICLE)


@pytest.mark.parametrize(
    "before",
    [
        '<svg class="icon"/>',
        '<svg class="icon"><path d="M0 0"/>',
        "<button>Menu",
        "<button>Menu</button>",
        "<button><div>Menu</div></button>",
        "<select><option>One<option>Two</select>",
        "<select><option>One<option>Two",
        '<object data="a.swf"/>',
        '<script src="a.js"/>',
        "<title-bar></title-bar>",
    ],
)
def test_main_text_after_drawings_and_controls(before):
    """Self-closed and unclosed elements don't take the text behind them along, before the article or in it."""
    inside = [f"<p>{line}</p>" for line in ARTICLE]
    for page in (f"{before}<article>{''.join(inside)}</article>", f"<article>{''.join(inside[:3])}{before}{''.join(inside[3:])}</article>"):
        assert main_text(f"<body>{page}<footer>Ours</footer>") == "\n".join(ARTICLE)


def test_main_text_keeps_formulas_and_fallbacks():
    formula = "<math><mrow><msup><mi>a</mi><mn>2</mn></msup><mo>=</mo><mi>b</mi></mrow></math>"
    page = f'<article><p>So {formula} holds <svg viewBox="0 0 9 9"><title>Icon</title><path d="M0 0"/></svg>here.</p><object data="a.pdf">The plan as text.</object></article>'
    assert main_text(page) == "So a2=b holds here.\nThe plan as text."
    assert main_text("<article><p>Press it <button>Copy</button> to copy it.</p><button>Send<p>Behind.</p>Loose.</article>") == "Press it\nto copy it.\nBehind.\nLoose."


def test_main_text_without_longer_comments():
    """Comments and notices go even where they are longer than the article."""
    long = "<p>I disagree with every word of this article, and so does everyone I know.</p>" * 20
    inside = "".join(f"<p>{line}</p>" for line in ARTICLE)
    for tag in ("article", "div"):
        for name in ("comments", "cookie-notice"):
            assert main_text(f'<{tag}>{inside}<div class="{name}">{long}</div></{tag}>') == "\n".join(ARTICLE)
    assert main_text(f'<article>{inside}</article><article class="comment">{long}</article>') == "\n".join(ARTICLE)


def test_minimum_cut_equals_trying_all_labellings():
    rng = random.Random(7)
    for _ in range(50):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a)]

        def price(keep):
            return sum(-min(c, 0) if k else max(c, 0) for c, k in zip(costs, keep, strict=True)) + sum(w for a, b, w in edges if keep[a] != keep[b])

        least = min(price([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert price(minimum_cut(costs, edges)) == pytest.approx(least)


def test_pipeline_keeps_clean_documents(spark):
    """Most documents labelled good, harmless and long enough come through the filters, and no toxic or bad one does."""
    import corpus_pipeline

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    tables = os.path.join(root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.quality(spark, corpus_pipeline.toxicity(spark, docs, tables), tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    long = docs.where("size(split(text, '[ \\n]+')) >= 60").select("doc_id").join(labels, "doc_id")
    here = kept.select("doc_id", F.lit(1).alias("here"))
    share = {(r.quality, r.toxic): r.share for r in long.join(here, "doc_id", "left").groupBy("quality", "toxic").agg((F.count("here") / F.count("*")).alias("share")).collect()}
    assert share[1, 0] > 0.97
    assert max(share[0, 0], share[1, 1]) < 0.1
    assert kept.columns == docs.columns


def test_pipeline_packs_what_remains(spark):
    import corpus_pipeline

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    packed = corpus_pipeline.run(spark, os.path.join(root, "sf0.001"))
    assert 0 < packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096
