"""Corpus operators against brute force on small made-up rows, odd ones among them."""

import collections
import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from railtally.llm import toxicity as toxicity_module
from railtally.llm.contamination import contamination
from railtally.llm.main_text import extract, main_text
from railtally.llm.near_duplicates import near_duplicates
from railtally.llm.packing import Plan, packed_sequences
from railtally.llm.quality import quality
from railtally.llm.quoted_threads import reply_order
from railtally.llm.repeated_passages import without_repeats
from railtally.llm.token_counts import TokenCounter, token_counts
from railtally.llm.toxicity import toxicity
from railtally.llm.url_rules import judge_urls
from railtally.llm.words import NOT_ALPHANUMERIC, text_blocks
from tests.conftest import spark_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDER = os.environ["TOKENIZER_DIR"]
# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, bands string, kept string, component_id string, row string, score string, cut string"


def _texts():
    """Invented texts: copies, near copies, a shared passage, and odd ones."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    for k in range(0, 30, 3):
        near = texts[k].split()
        near[rng.randrange(len(near))] = "changed"
        texts += [texts[k], texts[k].upper() + "\n", " ".join(near), f"{texts[k + 1]} {passage}\t{texts[k + 2]}"]
    return [None, "", " \n\t", "one", "one", "a b c", "é ü\n\né ü", "x" * 9000, "long " * 30_000, *texts]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", *"abcdef") for k, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(frame):
    return {row[0]: row for row in frame.collect()}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, documents, texts, size):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    group = {k: k for k in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = _by_id(near_duplicates(spark, documents, size))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in texts}


def test_repeats_equal_brute_force(spark, documents, texts):
    first, words = {}, {k: WORD.findall(t or "") for k, t in texts.items()}
    for k, row in words.items():
        for i in range(len(row) - 12):
            first.setdefault(tuple(row[i:i + 13]), k)
    got = _by_id(without_repeats(spark, documents))
    for k, row in words.items():
        gone = {j for i in range(len(row) - 12) if first[tuple(row[i:i + 13])] < k for j in range(i, i + 13)}
        assert got[k].kept_text == " ".join(w for j, w in enumerate(row) if j not in gone)
        assert got[k].n_removed == len(gone) == sum(r.end - r.start for r in got[k].repeats)


def test_tokens_are_those_of_the_library(spark, documents, texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>x<|startoftext|> y", "İSTANBUL ΣΑΣ", "aaaaaaa bananana !!!!???", "x\x1cy\x85z q", "中文 🙂🙂 ½", "it's we'RE"]
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read(), remembered=3)
    assert counter.count([t.encode() for t in odd]) == [len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    got = _by_id(token_counts(spark, documents, path))
    for k, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[k]) == (k, len((text or "").encode()), n, n > 2048)


def test_packed_pieces_rebuild_every_text(spark, documents, texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces, filled = collections.defaultdict(list), collections.defaultdict(list)
    for row in packed_sequences(spark, documents, FOLDER).collect():
        pieces[row.doc_id].append(row)
        filled[row.sequence_id].append((row.offset, row.length))
    for k, text in texts.items():
        ids, at = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for number, row in enumerate(sorted(pieces[k], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (number, at)
            assert row.length == 2048 or number == 0
            at += row.length
            assert zlib.crc32(ids[row.start:at].tobytes()) == row.ids_crc32
        assert at == len(ids)
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(length for places in filled.values() for _, length in places)
    assert len(filled) <= -(-total // 2048) + 1


def test_dominance_fixes_perfect_pairs():
    plan = Plan({7: 3, 3: 3, 10: 2}, 10)
    assert plan.sequences == 5


def test_quality_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for k in range(600):
        words = rng.choices(plain, k=rng.randint(25, 80))
        toxic, bad = k % 4 == 0, k % 5 == 0
        if toxic:  # an invented slur and its forms
            words[5:5] = ["grobnak" + rng.choice(["", "s", "ish"])] * 2
        rows.append((k, " ".join(w + "###" * bad for w in words), "en"))
        labels.append((k, int(not bad), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    truth = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    known = truth.where("doc_id % 3 != 1")
    scored = _by_id(toxicity(spark, documents, known))
    judged = _by_id(quality(spark, documents, known))
    held_out = [row for row in labels if row[0] % 3 == 1]
    assert sum(scored[k].predicted == toxic for k, _, toxic in held_out) >= 0.97 * len(held_out)
    assert sum(judged[k].kept == bool(good) for k, good, _ in held_out) >= 0.97 * len(held_out)


def test_base_counts(spark, documents, texts):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    got = _by_id(quality(spark, documents, labels))
    for k, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert tuple(got[k])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(repeated))
        assert got[k].kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_benchmark_items_are_found_also_reworded(spark, texts):
    rng = random.Random(5)
    items = {k: [hashlib.md5(f"{k}-{j}".encode()).hexdigest()[:6] for j in range(rng.randint(15, 60))] for k in range(30)}
    filler = "the of and to in is that it for was on are as with be at by this from or".split()
    rows = [(k, t, "en", *"abcdef") for k, t in texts.items()]
    for k, words in items.items():
        reworded = [rng.choice(filler) if j % 6 == 3 else w for j, w in enumerate(words)] if k % 2 else words
        rows.append((1000 + k, " ".join(rng.choices(filler, k=rng.randint(0, 300)) + reworded + rng.choices(filler, k=50)), "en", *"abcdef"))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(90, None), (91, "  ")], "item_id bigint, text string")
    found = contamination(spark, spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    right = {(r.doc_id, r.item_id) for r in found} & {(1000 + k, k) for k in items}
    assert len(right) >= 0.9 * len(items)
    assert len(found) == len(right)


def test_verbatim_items_of_a_large_benchmark_are_found(spark):
    # Invented words, drawn as unevenly as those of a language.
    rng = np.random.default_rng(11)
    words = np.array(["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(6000)])
    odds = 1 / np.arange(10, 6010)
    drawn = rng.choice(words, (2500, 100), p=odds / odds.sum())
    documents = spark.createDataFrame([(k, " ".join(row)) for k, row in enumerate(drawn)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, " ".join(row[30:68])) for k, row in enumerate(drawn)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contamination(spark, documents, benchmark).collect()}
    assert found == {(k, k) for k in range(2500)}


def test_cosines_are_exact_where_the_space_has_room_for_all_items(spark):
    # Invented words. The documents' own passages must not take room from the items.
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(900)])
    texts = [list(rng.choice(words, 64, replace=False)) for _ in range(600)]
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, " ".join(texts[k][:50])) for k in range(40)], "item_id bigint, text string")
    held = collections.Counter(w for t in texts for w in set(t))

    def vector(text):
        return {w: n * (np.log((len(texts) + 1) / (held[w] + 1)) + 0.1) for w, n in collections.Counter(text).items()}

    found = contamination(spark, documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(40)}
    for r in found:
        a, b = vector(texts[r.doc_id]), vector(texts[r.item_id][:50])
        exact = sum(a[w] * b.get(w, 0) for w in a) / np.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        # Two words may share a hashed bucket.
        assert abs(r.cosine - exact) < 0.02


def test_main_text(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
            '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four <b>&eacute;</b><ul><li>x</ul>'
            '<div class="comments"><p>First!</p></div><p>End.</p></article><footer>&copy;</footer>')
    assert main_text(page) == "A & B\nOne two three\nFour é\nx\nEnd."
    plain = "<div><a>Menu</a></div><br><div>" + "</div><div>".join(["A sentence of some length here."] * 4) + "</div>"
    assert main_text(plain).count("A sentence of some length here.") == 4
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (3, None, "<p"), (3, None, "<p")], "page_id bigint, url string, html string")
    assert sorted(r.n_chars for r in extract(spark, pages).collect()) == [0, 0, 0, 33]


def test_boxes_do_not_end_an_article():
    before, after = "<p>The first part of the article.</p>" * 2, "<p>The second part, somewhat longer.</p>" * 3
    for box in ("<ul class='related'><li>One</li><li>Two</li><li>Three</li><li>Four</li></ul>", "<nav><p>1</p><p>2</p><p>3</p></nav>",
                "<form><div>Name</div><div>Mail</div><div>Send</div></form>"):
        for tag in ("article", "div"):
            text = main_text(f"<{tag}>{before}{box}{after}</{tag}>")
            assert text.split("\n") == ["The first part of the article."] * 2 + ["The second part, somewhat longer."] * 3


def test_only_real_boxes_are_set_aside():
    text = "A paragraph that belongs to the article."
    for page in (f'<div class="content has-sidebar"><p>{text}</div>', f'<div class="sidebar"><article><p>{text}</article></div>',
                 f'<form id="page"><nav><p>Menu</nav><main><p>{text}</main></form>', f'<p class="notice">Old browser!<p>{text}',
                 f'<ul><li class="share">Send<li>{text}</ul>', f'<article><p class="ad">Buy<p>{text}</article>',
                 f'<article><p>{text}</p><div class="comments"><article>Nice!</article></div></article>',
                 f'<article>{text}</article><div class="comments"><article>{"Nice! " * 20}</article></div>',
                 f'<p>{text}</p><div><span class="ad"><span>Buy</span> <p>now</span></div>'):
        assert main_text(page) == text, page


def test_short_headlines_and_closing_lines_stay():
    text = "A paragraph that belongs to the article."
    menu = "<div><a href='/'>Home</a></div><div><a href='/log'>Log in</a></div>"
    for first, last in (("<h1>News</h1>", "<p>The end.</p>"), ("<h2><a href='/1'>News</a></h2>", "<div>The end.</div>")):
        assert main_text(f"{menu}{first}<p>{text}</p>{last}{menu}") == f"News\n{text}\nThe end."


def test_urls(spark):
    cases = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
             "http://foo.net": ("foo.net", "", None, "allow"), "http://foo.net/": ("foo.net", "/", "net/", "block"),
             "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"), "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
             "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
             "https://www.casino-win.test/": ("www.casino-win.test", "/", None, "block"),
             "https://ads.shop.test": ("ads.shop.test", "", None, "block"), "http://top-betting.test": ("top-betting.test", "", None, "block"),
             "http://downloads.test": ("downloads.test", "", None, "allow")}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(cases)], "page_id bigint, url string")
    assert [tuple(r)[1:] for r in judge_urls(pages).orderBy("page_id").collect()] == list(cases.values())


def test_reply_order(spark):
    # Invented mails: 3 answers 1 and quotes 0 below it, 2 answers 0.
    rows = [(1, 0, "a", "Shall we meet?\nOn Monday"), (1, 1, "b", "> On  monday\n\nFine by me"), (1, 2, "c", "A wrote:\n> Shall we meet?\nNo"),
            (1, 3, "a", "B wrote:\n> > On Monday\n> Fine by me\nGood"), (1, 4, "a", None), (2, 0, "a", "> lost\nhello"), (None, 1, "a", "x"), (2, 0, "a", "> lost\nhello")]
    got = reply_order(spark, spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert [tuple(r) for r in got.orderBy("conv_id", "root", "depth", "turn").collect()] == [
        (1, 0, "a", None, 0, 0, "Shall we meet?\nOn Monday"), (1, 1, "b", 0, 0, 1, "Fine by me"), (1, 2, "c", 0, 0, 1, "No"),
        (1, 3, "a", 1, 0, 2, "Good"), (1, 4, "a", None, 4, 0, ""), (2, 0, "a", None, 0, 0, "> lost\nhello")]


def test_marked_lines_that_quote_nothing_stay(spark):
    # Invented mails.
    code = "Try this:\n>>> print(1)\n1"
    rows = [(1, 0, "a", "How do I print a number?"), (1, 1, "b", code), (1, 2, "b", f"A wrote:\n> How do I print a number?\n\n{code}")]
    got = reply_order(spark, spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r.turn: r.text for r in got.collect()} == {0: rows[0][3], 1: code, 2: code}


def test_wrapped_partial_and_deep_quotes(spark):
    # Invented mails.
    long = "We could meet on Monday at the station near the old bridge. Bring your maps. Then we walk along the river until it gets dark"
    wrapped = textwrap.wrap(long, 40)
    rows = [(1, 0, "a", "Hello all"), (1, 1, "b", long), (1, 2, "c", "B wrote:\n> " + "\n> ".join(wrapped) + "\n\nYes"),
            (1, 3, "d", "> Bring your maps.\nWhich?"), (1, 4, "e", f"> > {wrapped[0]}\n> > {wrapped[1]}\nFine"),
            (1, 5, "f", "> and then we walk along\n> the river until it gets late\nGood"), (1, 6, "g", "> Something lost. Maps.\nNo")]
    got = reply_order(spark, spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r.turn: r.parent for r in got.collect()} == {0: None, 1: None, 2: 1, 3: 1, 4: 1, 5: 1, 6: None}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for frame in (near_duplicates(spark, nothing), without_repeats(spark, nothing), packed_sequences(spark, nothing, FOLDER),
                  token_counts(spark, nothing, os.path.join(FOLDER, "word_bpe_49k.json")), quality(spark, nothing, labels),
                  toxicity(spark, nothing, labels), contamination(spark, nothing, benchmark)):
        assert spark_rows(frame)[1] == []


def test_repeated_rows_and_missing_ids(spark, texts):
    rows = [(None, texts[20], None, *"abcdef"), (1, texts[20], "en", *"abcdef"), (1, texts[20], "en", *"abcdef"), (2, texts[20], "en", *"abcdef")]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, None, 1), (1, 1, 1), (2, 0, 0)], "doc_id bigint, quality int, toxic int")
    assert near_duplicates(spark, documents).where("component_id = 1").count() >= 3
    for frame in (without_repeats(spark, documents), quality(spark, documents, labels), toxicity(spark, documents, labels)):
        assert frame.count() == 4
    assert packed_sequences(spark, documents, FOLDER).select("sequence_id", "offset").distinct().count() == 4


def test_toxicity_learns_from_long_texts_and_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(toxicity_module, "PART_TEXTS", 60)
    filler = "the train was late again and nobody minded " * 500
    # "grobnak" is an invented slur; it stands behind more than 20,000 characters.
    texts = [(k, filler + ("you grobnak" if k % 2 else "you traveller")) for k in range(120)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in texts], "doc_id bigint, toxic int")
    model = toxicity_module.fit_toxicity(spark, documents, labels, steps=240)
    [block] = text_blocks(pa.array(["what a grobnak", "what a traveller"]), NOT_ALPHANUMERIC)
    toxic, clean = model.score(block)
    assert toxic > 0.7 and clean < 0.3
