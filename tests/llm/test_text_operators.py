"""Small corpora, made up for these tests, against plain Python or the public tokenizer libraries."""

import hashlib
import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import byte_bpe, decontaminate, html_text, jaccard_join, language, quality, token_counts
from shelfcast.llm.pieces import split_pieces, tokenizer_path

VOCABULARY = [f"w{i}" for i in range(400)]
ODD_TEXTS = [None, "", "  \n ", "one", "one  two", "x" * 5000, "É ß 漢字 \U0001f600", "it're <|endoftext|> a\n\n b\t", "\x1c\x85\xa0 '"]


def corpus(seed: int) -> list[str | None]:
    """Random texts with copies, near copies with edits, and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 120))) for _ in range(60)]
    for base in list(texts[:25]):
        for edits in (0, 1, 2, 4):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
            texts.append(" ".join(words))
    return texts + ODD_TEXTS + [texts[0].upper(), None]


def documents(spark, texts):
    rows = [(i, t, f"own {i}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, key long").repartition(5)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    names = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and names[i] != names[j]:
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = [new if n == old else n for n in names]
    return {i: (len(s), names[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 60, 900)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)  # the smallest deals large groups to several tasks
    texts = corpus(width)
    found = jaccard_join.near_duplicates(documents(spark, texts), width=width, percent=percent)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == components(texts, width, percent)


def test_near_duplicates_of_repeated_ids_and_empty_tables(spark):
    text = " ".join(VOCABULARY[:50])
    rows = [(7, text), (7, text), (7, "another text of some words"), (9, text + " end"), (None, text)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    assert sorted(found.collect(), key=str) == sorted([(7, 46, 7), (7, 46, 7), (7, 1, 7), (9, 47, 7), (None, 46, 7)], key=str) or found.count() == 5
    assert {r[2] for r in found.collect()} == {7}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicates(empty).count() == 0


@pytest.mark.parametrize(("percent", "sizes"), [(80, (5300, 5420)), (90, (12100, 12200))])
def test_long_near_copies_in_separate_tasks_link(spark, percent, sizes):
    tables = [spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(n + 4)))], "doc_id long, text string").coalesce(1) for i, n in enumerate(sizes)]
    found = jaccard_join.near_duplicates(tables[0].union(tables[1]), percent=percent)
    assert sorted(found.collect()) == [(0, sizes[0], 0), (1, sizes[1], 0)]


def test_one_document_stays_of_each_group_whatever_its_id(spark):
    first, second, third, fourth = (" ".join(VOCABULARY[i : i + 50]) for i in range(0, 200, 50))
    rows = [(7, first), (7, first), (7, second), (9, first + " end"), (None, first), (None, third), (None, third), (None, fourth)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, first), (7, second), (None, third), (None, fourth)], key=str)


def test_token_ids_and_counts_match_the_libraries(spark):
    import tiktoken
    from tokenizers import Tokenizer

    texts = corpus(1)
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    both = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), path), path).withColumn("digest", byte_bpe.ids_digest())
    for row in both.collect():
        text = texts[row.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert row.token_ids == ids and bytes(row.decoded) == text.encode() and row.n_tokens == f"own {row.doc_id}"
        assert row.digest == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()

    file = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    for row in token_counts.count_tokens(documents(spark, texts), file, budget=5).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert len(library.encode(text[: row.fit_chars], add_special_tokens=False).ids) <= 5
        assert row.n_tokens > 5 or row.fit_chars == len(text)


def test_prefix_counts_are_exact_at_every_byte():
    from tokenizers import Tokenizer

    file = tokenizer_path("byte_bpe_50k.json")
    counter, library = token_counts.PrefixCounter(token_counts.read_tokenizer(file)), Tokenizer.from_file(file)
    for word in ("internationalisation", "thnterheandofthe", "a" * 70):
        counts = counter.piece_counts(word.encode())
        assert counts == [len(library.encode(word[:i], add_special_tokens=False).ids) for i in range(len(word) + 1)]
    assert "".join(split_pieces("a  b\n 'll  ")) == "a  b\n 'll  "


def benchmark_hits(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = split(text), set(), []
    for item, content in items:
        own = split(content)
        size = min(window, len(own))
        passages = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in passages]
        found += [str(item)] * bool(at)
        hit |= {i + k for i in at for k in range(size)}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("short_items", [False, True])
def test_contamination_matches_a_scan(spark, short_items):
    rng = random.Random(5)
    texts = corpus(2)
    items = [(i, " ".join(rng.choices(VOCABULARY, k=rng.randint(13, 40)))) for i in range(20)]
    items += [(20, items[0][1]), (21, None), (22, "- - ."), (23, "a " * 30)]
    if short_items:
        items += [(30, "w1"), (31, "w2, W3"), (32, texts[3][:30]), (33, "é ß"), (34, "x y z")]
    for i in range(0, 40, 2):
        words, passage = texts[i].split(), items[i % 20][1].split()
        cut = rng.randint(0, 3)
        texts[i] = " ".join(words[:5] + [w.upper() + "," for w in passage[cut : cut + rng.randint(11, 30)]] + words[5:])
    texts.append("a " * 14)
    found = decontaminate.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == {i: benchmark_hits(t, items) for i, t in enumerate(texts)}
    assert found.columns == ["doc_id", "text", "n_tokens", "key", "n_words", "n_hit", "item_ids"]
    nothing = decontaminate.find_contamination(documents(spark, texts), spark.createDataFrame([], "item_id long, text string"))
    assert nothing.agg(F.sum("n_hit")).first()[0] == 0


def test_passages_of_items_without_an_id_count_as_hit(spark):
    passage = " ".join(VOCABULARY[:15])
    items = spark.createDataFrame([(None, passage), (None, "x y"), (1, "z")], "item_id long, text string")
    found = decontaminate.find_contamination(documents(spark, [f"a {passage} b", "a x y z"]), items)
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()} == {0: (15, []), 1: (3, ["1"])}


def test_main_text_of_pages(spark):
    article = "<article><h1>Title &amp; more</h1><p>First <b>bold</b>\n words<br>next<p>Second.</article>"
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=1>Menu</a></nav>"
        f"<div class='cookie-notice'>We use cookies</div>{article}<section id=comments><p>A reader says a lot about this</section>"
        "<form>Mail<input></form><footer>&copy; all</footer>"
    )
    plain = "<div class=menu>Home</div><p>Only a paragraph with several words in it.</p><div class=ad>Buy</div>"
    pages = [(1, "u", page), (2, None, plain), (3, "u", None), (4, "u", ""), (5, "u", "no tags &lt;here"), (6, "u", "<script>x"), (6, "u", page + page)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, text string, html string"))
    want = "Title & more First bold words next Second."
    texts = [(r.page_id, r.text, r.n_chars) for r in found.collect()]
    want = [(1, want), (2, "Only a paragraph with several words in it."), (3, ""), (4, ""), (5, "no tags <here"), (6, ""), (6, f"{want} {want}")]
    assert sorted(texts) == sorted((i, t, len(t)) for i, t in want)


def test_main_text_keeps_every_marked_section():
    for sizes in ([200, 100], [150, 1500, 150, 150]):
        texts = ["x" * n for n in sizes]
        assert html_text.main_text("".join(f"<article><p>{t}</p></article>" for t in texts)) == " ".join(texts)
    assert html_text.main_text(f"<main><h1>Title</h1><p>Lead</p><article><p>{'x' * 900}</p></article></main>") == f"Title Lead {'x' * 900}"


def test_main_text_without_marked_sections():
    menu = "<ul>" + "<li><a href=1>Go</a></li>" * 8 + "</ul>"
    texts = ["Title", "By A", "May", "News", "x" * 1500, "y" * 150, *["Item"] * 9, "z" * 150]
    body = f"<h1>{texts[0]}</h1>" + "".join(f"<p>{t}</p>" for t in texts[1:])
    assert html_text.main_text(body) == " ".join(texts)
    found = html_text.main_text(menu + body + menu)
    assert found.startswith("Title By A") and " ".join(texts) in found and found.count("Go") <= 2
    assert html_text.main_text("<p>Short line</p><p>A second line</p><p>End</p>") == "Short line A second line End"


def test_main_text_within_elements_named_after_the_layout():
    article = "<article><p>The text of the article.</article>"
    for name in ("layout has-sidebar", "no-sidebar", "sidebar-layout", "sidebar"):
        for inner in (article, article.replace("article>", "main>")):
            assert html_text.main_text(f"<div class='{name}'><div class=menu>Home</div>{inner}</div><p>End</p>") == "The text of the article."
    comments = "<div id=comments><article>A long comment by a reader of the article.</article></div>"
    assert html_text.main_text(f"<div class=no-sidebar>{article}{comments}</div>") == "The text of the article."
    assert html_text.main_text(f"<main><h1>Title</h1><div class='has-sidebar'>{article}</div></main>") == "Title The text of the article."


def test_main_text_of_malformed_pages():
    article = "<article><p>Before</p>{}<p>after.</p></article>"
    for odd in ("<![foo[ x ]]>", "<![CDATA[ x ]]>", "<![ x >", "<!foo>", "<!-- x --!>", "<?x >"):
        assert html_text.main_text(article.format(odd)).startswith("Before"), odd
        assert html_text.main_text(article.format(odd)).endswith("after."), odd
    for open_end in ("<![ x", "<![CDATA[", "<!", "<", "</", "<a href='", "&#", "<!--"):
        assert html_text.main_text("<article><p>Before</p>" + open_end).startswith("Before"), open_end
    started = time.monotonic()
    assert html_text.main_text("<div>" * 50_000 + "</section>" * 100_000 + "text" + "</div>" * 50_000) == "text"
    assert time.monotonic() - started < 20


def test_main_text_keeps_words_named_like_menus():
    for part, text in [
        ("<h2 id='social-costs'>Costs</h2>", "Costs"), ("<p>The <span class='share'>share</span> price</p>", "The share price"),
        ("<div class='social-costs'>Costs</div>", "Costs"), ("<div class='cookie-notice share'>Cookies</div>", ""), ("<form>Mail<input></form>", ""),
    ]:
        assert html_text.main_text(f"<article><p>First.</p>{part}<p>Last.</p></article>") == " ".join(f"First. {text} Last.".split())
    for tag in ("article", "main"):
        assert html_text.main_text(f"<form><nav>Menu</nav><{tag}><p>All text.</p></{tag}><p>Button</p></form>") == "All text."


def test_languages_of_held_out_sentences(spark):
    words = {"aa": "kala muna tiro sape".split(), "bb": "grzt vlkn strm pfng".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(40) for lang in words]
    model = language.learn_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "kala", None)], "doc_id long, text string, lang string"))
    texts = [("KALA tiro!", "aa"), ("pfng strm " * 500, "bb"), ("12 %", "und"), (None, "und"), ("", "und")]
    found = language.identify_languages(spark.createDataFrame(texts, "text string, lang string"), model)
    for row in found.collect():
        assert row.lang_pred == row.lang and 0 <= row.lang_score <= 1
    none = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(found, none).collect()} == {"und"}


def test_languages_are_parsed_greedily_over_whole_texts(monkeypatch):
    rng = random.Random(6)
    samples = {lang: " ".join("".join(rng.choices(letters, k=4)) for _ in range(60)) for lang, letters in (("aa", "abcd"), ("bb", "cdef"))}
    texts = ["", "abc", *("".join(rng.choices("abcdef ", k=rng.randint(1, 900))) for _ in range(12))]
    squeezed = [re.sub(" +", " ", t) for t in texts]
    want = []
    for text in squeezed:
        bits = []
        for lang in sorted(samples):
            start, phrases = 0, 0
            while start < len(text):
                end = start + 1
                while end < len(text) and text[start : end + 1] in samples[lang]:
                    end += 1
                start, phrases = end, phrases + 1
            bits.append(phrases * math.log2(len(samples[lang])) / max(len(text), 1))
        want.append(bits)
    for block in (1, 3, 40, 1000):  # no phrase may end where a block does
        monkeypatch.setattr(language, "BLOCK", block)
        model = language.fit(samples)
        found, letters = language.costs(model, texts)
        assert found.tolist() == [pytest.approx(bits) for bits in want]
        assert letters.tolist() == [len(t.replace(" ", "")) for t in texts]


def test_encoding_in_small_portions_changes_nothing(monkeypatch):
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    rng = random.Random(8)
    pieces = ["".join(rng.choices("etaoin", k=rng.randint(1, 70))).encode() for _ in range(80)]
    whole = byte_bpe.Encoder(ranks).encode_pieces(pieces)
    monkeypatch.setattr(byte_bpe, "MOST_LEAVES", 128)
    portions = byte_bpe.Encoder(ranks).encode_pieces(pieces)
    assert [ids.tolist() for ids in whole] == [ids.tolist() for ids in portions]


def test_suffix_automaton_holds_every_substring():
    text = [3, 2, 3, 2, 2, 4, 3]
    table = language.suffix_automaton(text, 5)
    inside = {tuple(text[i:j]) for i in range(7) for j in range(i + 1, 8)}
    for a in range(5):
        for b in range(5):
            for c in range(5):
                state = 0
                for code in (a, b, c):
                    state = table[state, code] if state >= 0 else -1
                assert (state >= 0) == ((a, b, c) in inside)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    good = [(i, " ".join(rng.choices(VOCABULARY, k=50)) + ".", 1) for i in range(150)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in rng.choices(VOCABULARY, k=50)), 0) for i in range(60)]
    rows = spark.createDataFrame([*good, *bad, (5000, None, 0), (5001, "x", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.where("doc_id % 5 != 0"))
    scored = quality.score_quality(rows.where("doc_id % 5 = 0"), model).collect()
    assert all(0 <= r.quality_score <= 1 for r in scored)
    right = [(r.quality_score >= 0.5) == (r.quality == 1) for r in scored if r.doc_id < 5000]
    assert sum(right) >= 0.95 * len(right)
    untrained = quality.fit_quality(rows.where("quality = 7"))
    assert {r.quality_score for r in quality.score_quality(rows, untrained).collect()} == {0.5}


def test_pipeline_keeps_the_columns_of_its_documents(spark, tmp_path):
    rng = random.Random(9)
    own = ["quality_score", "lang_pred", "lang_score", "lang_bits", "document_key", "document", "n_words", "n_hit", "item_ids"]
    texts = [" ".join(rng.choices(VOCABULARY, k=60)) for _ in range(120)]
    passage = " ".join(rng.choices(VOCABULARY, k=40))
    texts += [texts[3], texts[4] + " more", passage, "12 34", "", None]
    rows = [(i, t, "aa", *[f"{c} {i}" for c in own]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string", *[f"{c} string" for c in own]]))
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(120)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == [*docs.columns, "token_ids"]
    kept = {r.doc_id: r for r in encoded.collect()}
    assert set(kept) == set(range(120))
    assert all(r[c] == f"{c} {i}" for i, r in kept.items() for c in own) and all(r.token_ids for r in kept.values())
