"""Every text operator against a plain version on small rows, odd ones included.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyedflow.llm.decontamination import find_contaminated
from keyedflow.llm.host_quality import judge_by_host
from keyedflow.llm.html_text import main_text
from keyedflow.llm.language import identify_language, train_language_model
from keyedflow.llm.line_dedup import drop_repeated_lines
from keyedflow.llm.packing import pack_documents
from keyedflow.llm.personal_data import KINDS, find_personal_data
from keyedflow.llm.shingle_join import _listed, _repeated, link_similar
from keyedflow.llm.shingles import mix, word_hashes
from keyedflow.llm.substrings import remove_repeated_strings
from keyedflow.llm.suffixes import suffix_array
from keyedflow.llm.tokens import read_added_tokens
from keyedflow.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, source string, key string, places string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so") for b in ("da", "fe", "gi", "ho", "ju", "ta")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, edited and exact copies, a shared line, and NULL, empty, blank and long texts."""
    found = {i: f"{prose(i, 60)}\n{prose(1000, 12)}\n{prose(i + 500, 70)}" for i in range(12)}
    found |= {20 + i: found[i].replace(WORDS[i], "other", 1) for i in range(4)}
    return found | {30: found[5], 31: None, 32: "", 33: " \n\t", 34: "two words", 35: "two words", 36: "a  b\n \n c ", 37: prose(7, 20_000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "s", "x", "y") for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_packing_is_a_round_trip(spark, docs, empty, texts):
    ranks, file = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain, added = Tokenizer.from_file(file), read_added_tokens(file)
    marked = {40: "one<|endoftext|> two", 41: "<|endoftext|>", 42: "a  <|endoftext|>\n<|endoftext|>b <|endof"}
    texts = texts | marked
    docs = docs.union(spark.createDataFrame([(k, t, "s", "x", "y") for k, t in marked.items()], SCHEMA))
    got, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in pack_documents(docs, ranks, length=64, added_tokens=added).collect():
        got[r.doc_id][r.start] = np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        joined = [i for start in sorted(got[k]) for i in got[k][start]]
        assert joined == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for n, pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 64 or n == max(sequences)
    assert pack_documents(empty, ranks).count() == 0


def test_hashes_do_not_depend_on_place_or_length():
    long = b"x" * 200_000
    *_, words, first = word_hashes([b"b " * 70_000 + long, long + b" b", long, b"b"])
    assert len(set(words.tolist())) == 2 and words[first[1]] == words[first[2]] and words[first[3]] == words[0]


def test_repeated_lines(docs, empty, texts):
    shared = prose(1000, 12)
    rows = {r.doc_id: r for r in drop_repeated_lines(docs, min_chars=40, min_docs=5).collect()}
    holders = [k for k, t in texts.items() if t and shared in t.split("\n")]
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if line != shared or k == max(holders)]
        assert (rows[k].text, rows[k].n_lines, rows[k].places) == ("\n".join(kept), len(lines), "y")
    assert drop_repeated_lines(empty).count() == 0


def test_links(docs, empty, texts):
    sets = {}
    for k, text in texts.items():
        words = (text or "").split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert got == {k: (len(sets[k]), least[k]) for k in texts}
    assert link_similar(empty).count() == 0


def test_sets_whose_ids_hash_alike_share_a_shingle():
    halves = mix(np.arange(400_000, dtype=np.uint64)) >> np.uint64(32)
    order = np.argsort(halves)
    at = np.flatnonzero(halves[order][1:] == halves[order][:-1])[0]
    lists = [_listed({int(i): np.array([5], np.uint64)}, 1) for i in order[at : at + 2]]
    back = _repeated(pa.Table.from_batches(lists))
    assert len(back) - back.column("owners").null_count == 2


def test_suffix_array():
    pick = random.Random(1)
    for _ in range(300):
        text = np.array([pick.randint(1, pick.choice([1, 2, 5, 250])) for _ in range(pick.randint(1, 50))] + [0], np.uint16)
        assert suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("max_contents", [1, 5_000])
def test_repeated_strings(docs, texts, max_contents):
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = collections.Counter(d[i : i + 50] for d in data.values() for i in range(len(d) - 49))
    for r in remove_repeated_strings(docs, length=50, max_contents=max_contents).collect():
        text, gone = data[r.doc_id], np.zeros(len(data[r.doc_id]), bool)
        for i in range(len(text) - 49):
            if seen[text[i : i + 50]] > 1:
                gone[i : i + 50] = True
        assert bytes(r.kept) == bytes(np.frombuffer(text, np.uint8)[~gone]), r.doc_id


def test_benchmark_questions(spark, docs, empty):
    question = "The train to Karlstadt leaves at 14 and covers {} km in {} hours so how fast does it go"
    items = spark.createDataFrame([(1, question.format(120, 2)), (2, None)], "item_id long, text string")
    told = [(1, prose(1, 30) + " " + question.format(120, 2)), (2, question.format(450, 3) + " " + prose(2, 9)), (3, prose(3, 90)), (4, None)]
    got = find_contaminated(spark.createDataFrame(told, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in got} == {(1, 1, True), (2, 1, False)}
    assert find_contaminated(empty, items).count() == 0


def test_passages_and_short_benchmark_questions(spark):
    long = prose(70, 300)
    items = [(1, long), (2, "What is 17 times 23?"), (3, "Anna Berg, Karl Dahl, Eva Falk, Jon Holm, 1911 1912 1913 1914"), (4, "Why?")]
    told = [(1, prose(71, 40) + " " + " ".join(long.split()[120:220])), (2, f"So: what is 17 times 23? {prose(72, 40)}"), (3, f"{prose(73, 9)} {items[2][1]}"), (4, f"Why? {prose(74, 50)}")]
    found = find_contaminated(spark.createDataFrame(told, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {(1, 1, True), (2, 2, True), (3, 3, True)}
    assert all(0 < r.share <= 1 for r in found)
    asked = spark.createDataFrame(items[3:], "item_id long, text string")
    assert [r.doc_id for r in find_contaminated(spark.createDataFrame(told, "doc_id long, text string"), asked, shortest=1).collect()] == [4]


def test_benchmark_passages_against_plain_python(spark):
    """Texts of plain words, with items cut, joined and repeated at random, and columns named like the operator's own."""
    pick = random.Random(11)
    items = {i: prose(900 + i, length) for i, length in enumerate([3, 5, 8, 12, 13, 14, 20, 40, 60])}
    told = []
    for i in range(80):
        words = items[pick.randrange(len(items))].split()
        start = pick.randrange(len(words))
        told.append((i, f"{prose(i, pick.randrange(20))} {' '.join(words[start : start + pick.randrange(1, 40)])} {prose(i + 80, 9)}", 1, 2, 3))
    told += [told[0], (0, told[1][1], 1, 2, 3)]
    runs = lambda text, width: [tuple(text.split()[i : i + width]) for i in range(len(text.split()) - width + 1)]

    def share(texts: list[str], item: str) -> float:
        """The better of the operator's two measures that applies, 0 if neither does."""
        held = lambda width: [any(run in runs(text, width) for text in texts) for run in runs(item, width)]
        alike, passages = held(8), held(min(13, len(item.split())))
        return sum(alike) / len(alike) if alike and 2 * sum(alike) >= len(alike) else sum(passages) / len(passages)

    texts = {key: [row[1] for row in told if row[0] == key] for key in range(80)}
    want = {(key, item): share(found, text) for key, found in texts.items() for item, text in items.items()}
    docs = spark.createDataFrame(told, "doc_id long, text string, item long, window long, place long")
    found = find_contaminated(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.share for r in found} == {pair: value for pair, value in want.items() if value} and len(found) > 20
    assert all(r.verbatim for r in found)


def test_personal_data(spark, empty):
    rows = [
        (1, "Écrire à jo.doe@mail.example.com ou +1 (212) 555-0199."),
        (2, "from 10.0.0.256 and 10.0.0.25 with 4539 1488 0343 6467 today"),
        (3, None),
        (4, "1234567890123456"),
    ]
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.base] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("email", 9, 32), ("phone", 36, 53)], 2: [("ip", 20, 29), ("card", 35, 54)], 3: [], 4: []}
    assert find_personal_data(empty).count() == 0


@pytest.mark.parametrize("rows", [1, 60])
def test_personal_data_in_loose_forms(spark, rows):
    """Few rows teach nothing, more teach the trees; the numbers and addresses are made up."""
    pick = random.Random(5)
    number = lambda n: "".join(pick.choice("123456789") for _ in range(n))

    def card(valid: bool) -> str:
        start = "4" + number(14)
        total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(start))
        return f"{start}{(-total + (not valid)) % 10}"

    told, want = [], {}
    for i in range(rows):
        octets = [pick.randrange(10, 250) for _ in range(4)]
        good = [("card", card(True)), ("card", card(True)), ("ip", "[.]".join(map(str, octets))), ("email", f"jo{i} (at) mail{i} (dot) example.com"), ("phone", f"(212) 555-{number(4)}")]
        bad = [card(False), f"{number(3)}.999.{number(2)}.1", f"noon @ 5 . {number(1)}", number(12), "ab0411590525cd"]
        text, spans = "", []
        for kind, found in good:
            spans.append((kind, len(text), len(text) + len(found)))
            text += found + (" " if kind == "card" and len(spans) == 1 else " und ")
        told.append((i, text + " und ".join(bad)))
        want[i] = spans
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.spans] for r in find_personal_data(spark.createDataFrame(told, "doc_id long, text string")).collect()}
    assert got == want


def test_main_text():
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><a href=x>Home</a></nav>
    <div class="ad">Buy now, while it lasts, at a low price.</div><article><h1>A &amp; B</h1><p>First  <b>long</b>
    paragraph, with some text. And more of it.<p>Second<br>one, which is long enough too.</p><div class=comments>No!</div>
    </article><footer>&copy; me"""
    assert main_text(page) == "A & B\n\nFirst long paragraph, with some text. And more of it.\n\nSecond one, which is long enough too."
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""


@pytest.mark.parametrize("tag", ['p class="a""', "p title=Bob's", "p 'a", 'p title="a > b"', "p title = 'a > b'", 'p title=a?b="c', 'p title="a'])
def test_main_text_after_odd_quotes(tag):
    assert main_text(f"<body><{tag}>One text, which is long enough.</p><p>Another text, just as long.</p>") == "One text, which is long enough.\n\nAnother text, just as long."


@pytest.mark.parametrize(
    "around", ['<body class="post has-sidebar">', "<form>", '<div class="page with-widget"><main id="ad">', '<article class="share">', '<div role="menu"><nav><div class="promo">']
)
def test_main_text_in_elements_with_misleading_names(around):
    page = f"""{around}<h1>Title</h1><p>One text, which is long enough.</p><p>Another text, just as long.</p>
    <div class="sidebar"><p>A text beside it, also quite long.</p></div>"""
    assert main_text(page) == "Title\n\nOne text, which is long enough.\n\nAnother text, just as long."


@pytest.mark.parametrize(
    "part", ['<h2 id="social-life">Friends</h2>', '<h2 id="related-work">Friends</h2>', '<h2 class="share">Friends</h2>', '<p class="notice">Friends</p>', '<header><h2>Friends</h2></header>']
)
@pytest.mark.parametrize("around", ["article", "main"])
def test_main_text_keeps_parts_that_names_do_not_set_apart(around, part):
    page = f"<body><nav>Home</nav><{around}>{part}<p>One text, which is long enough.</p><p>Another text, just as long.</p></{around}>"
    assert main_text(page) == "Friends\n\nOne text, which is long enough.\n\nAnother text, just as long."


@pytest.mark.parametrize("name", ["comments", "ads", "post-comments", "sponsored"])
@pytest.mark.parametrize("page", ["<article>{0}</article>{1}", "<article>{0}{1}</article>", "<div><div>{0}</div>{1}</div>", '<div class="with-sidebar"><div>{0}</div>{1}</div>', "{1}<main>{0}</main>"])
def test_main_text_leaves_longer_comments_and_adverts(page, name):
    article = "".join(f"<p>Paragraph {i} of the article, with some words.</p>" for i in range(4))
    others = "".join(f"<div><p>Reader {i} says this, and more, and then a lot more besides.</p></div>" for i in range(12))
    found = main_text("<body><nav>Home</nav>" + page.format(article, f'<div class="{name}">{others}</div>'))
    assert found == "\n\n".join(f"Paragraph {i} of the article, with some words." for i in range(4))


def test_main_text_is_not_a_long_footer():
    assert main_text("<body><article><h1>Short.</h1></article><footer>Much more, with all names, places, and dates.</footer>") == "Short."


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize("part", ["section", "table><tr><td", "ul><li", "blockquote", "pre"])
def test_main_text_beside_a_long_part(around, part):
    long = "A long text, with many words, and more of them. " * 20
    page = f"<body><nav>Home</nav><{around}><h1>Title</h1><p>Intro.</p><{part}>{long}</{part.split('>')[0]}><p>End.</p></{around}><p>Imprint</p>"
    assert main_text(page) == f"Title\n\nIntro.\n\n{long.strip()}\n\nEnd."


def test_main_text_keeps_all_marked_text():
    long = "<p>A long text, with many words, and more of them.</p>" * 20
    assert main_text(f"<body><div><div>{long}</div><div><p>The last words, in a place of their own.</p></div></div>").endswith("of their own.")


def test_urls(spark):
    rows = [(1, "http://A.Example.com/en/x?q"), (2, "https://www.example.com/en/1"), (3, None), (4, "none"), (5, "http://b.net/es/"), (6, "http://com")]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert got[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5][2:] == ("net/es/", "block") and got[6][:3] == ("com", "", None)


def test_documents_of_bad_hosts_go(spark):
    """A host that fails nine times of ten loses its good documents too; small hosts are judged by the others."""
    good, bad = prose(1, 80), "too short"
    rows = [(i, bad if i % 10 else good, "bad") for i in range(200)] + [(200 + i, good if i % 10 else bad, f"host {i % 5}") for i in range(500)]
    rows += [(900, bad, "new"), (901, good, "new"), (902, good, None)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: (text == bad, text == good and host != "bad") for i, text, host in rows}


def test_host_quality(docs, texts):
    for r in judge_by_host(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.kept <= (not r.base_failed)


def test_language(spark):
    spoken = {"en": "the house and the garden were with them", "de": "das haus und der garten waren bei ihnen", "fr": "la maison et le jardin étaient avec eux"}
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(spoken[lang].split(), k=20)), lang) for i in range(90) for lang in spoken]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("der garten und das haus", "de"), (None, "und"), ("12 + 3!", "und"), ("avec la maison", "fr")], "text string, want string")
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in identify_language(asked, model).collect())
    assert identify_language(asked, train_language_model(asked.withColumn("lang", F.lit(None).cast("string")))).where("lang_pred != 'und'").count() == 0


def test_personal_data_is_judged_by_all_candidates(spark, monkeypatch):
    """30,000 made-up numbers, half of them phone numbers."""
    learned = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, rows: (learned.append(rows.count()), fit(self, rows))[1])
    number = "concat(if(i % 2 = 0, '0301', '91'), lpad(id * 100 + i, 7, '5'))"
    docs = spark.range(300).selectExpr("id AS doc_id", f"array_join(transform(sequence(1, 100), i -> {number}), '; ') AS text")
    assert sum(len(r.spans) for r in find_personal_data(docs).collect()) == 15_000
    assert 20_000 < learned[0] < 25_000
