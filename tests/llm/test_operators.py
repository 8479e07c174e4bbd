"""Each operator against a brute-force version, an exact round trip or held-out texts, and on odd and empty tables."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import (
    byte_pairs, char_models, components, decontamination, line_frequency, main_text, pseudonyms, repeated_spans, sharding,
    simhash, url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(df, column="text"):
    return [r[0] for r in df.select(column).collect()]


# Every operator must return all rows of the odd table and none of an empty one.
OPERATORS = {
    "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "key"),
    "quality": lambda d: line_frequency.quality_verdicts(d),
    "near duplicates": lambda d: simhash.near_duplicates(d),
    "shards": lambda d: sharding.shard_by_bytes(d, 3),
    "benchmark": lambda d: decontamination.find_benchmark_passages(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "repeats": lambda d: repeated_spans.remove_repeats(d),
    "languages": lambda d: char_models.score_languages(d, char_models.fit_languages(d)),
    "tokens": lambda d: byte_pairs.decode(byte_pairs.encode(d, byte_pairs.read_vocabulary()), byte_pairs.read_vocabulary()),
    "main text": lambda d: main_text.extract_main_text(d, "text", "main"),
    "url rules": lambda d: url_rules.judge_urls(d, d.sparkSession.createDataFrame([("a", "/", "block")], "host string, path string, verdict string"), "doc_id", "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd_documents, name):
    found = OPERATORS[name](odd_documents)
    assert found.count() == 8
    assert OPERATORS[name](odd_documents.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_come_back():
    replace, restore = pseudonyms.replacer(b"k" * 32), pseudonyms.replacer(b"k" * 32, back=True)
    # Made-up personal data in valid formats.
    text = ("+1 (017) 555-7713 und.34@mail7.example.com 4539578763621486 152.143.123.131 31.12.1999 078-05-1120 "
            "DE89 3704 0044 0532 0130 00 token = \"9f33a8ecf7c5b09fe5949719b6b82bc439e9329b\"")
    new, n = replace(text)
    assert n == 8 and restore(new) == (text, 8)
    assert not set(re.findall(r"\S*\d{3}\S*", text)) & set(re.findall(r"\S*\d{3}\S*", new))
    assert re.sub(r"[0-9a-f]", "", text.split("token")[1]) == re.sub(r"[0-9a-f]", "", new.split("token")[1])
    card = new.split()[4]
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert replace("Version 1.2.3 of 12 items")[1] == 0


@pytest.mark.parametrize("count", [1, 2, 10, 97, 256])
def test_permutation_reaches_every_value_once(count):
    moved = [pseudonyms.permute(i, count, b"key", "x") for i in range(count)]
    assert sorted(moved) == list(range(count))
    assert [pseudonyms.permute(m, count, b"key", "x", back=True) for m in moved] == list(range(count))


def test_url_rules_match_brute_force(spark):
    pick = random.Random(3)
    hosts = ["org", "a.org", "b.a.org", "com", "x-a.org", "a.com", "c.b.a.org", ""]
    paths = ["", "/", "/a", "/a/b", "/a/bc", "/b?x", "/a#y"]
    urls = [f"http://{pick.choice(hosts).upper()}{pick.choice(paths)}" for _ in range(300)] + [None, "nothing", "://"]
    rules = [("org", "/", "allow"), ("a.org", "/a", "block"), ("b.a.org", "", "allow"), ("com", "/a/b", "block"), ("a.org", "/a/b", "allow")]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
                               spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for row in got:
        rest = (urls[row.page_id] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == (max(fits)[2:] if fits else (None, "allow")), urls[row.page_id]


def test_quality_statistics_match_brute_force(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choice(["a", "b c", " ", "\n", "the end of it ", "#", "\t", "é"]) for _ in range(pick.randint(0, 120))) for _ in range(80)]
    got = line_frequency.quality_verdicts(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, source string"))
    for row in got.collect():
        words, seen = WORD.findall(row.text), Counter()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen.update(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in row.text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), row.text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_shared_lines_go_but_copied_articles_stay(spark):
    pick = random.Random(7)
    prose = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    furniture, article = "Subscribe to our letter for more news", "\n".join(prose(15) for _ in range(6))
    rows = [(i, f"{prose(40)}\n{furniture}\n{prose(20)}", "h") for i in range(40)]
    rows += [(200 + i, article, "h") for i in range(60)]
    got = {r.doc_id: r for r in line_frequency.quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert all(furniture not in got[i].clean_text and got[i].kept for i in range(40))
    assert all(got[200 + i].clean_text == article and got[200 + i].kept for i in range(60))


def test_shared_lines_go_whatever_else_the_host_holds(spark):
    pick = random.Random(8)
    prose = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    footer, menu, article = prose(6), "\n".join(prose(10) for _ in range(6)), [prose(15) for _ in range(12)]
    rows = [(i, f"{prose(60)}\n{footer}", "copies") for i in range(40)]
    # Near copies of one article: each has another word changed.
    for i in range(400):
        lines = [x.split() for x in article]
        lines[i % 12][i % 15] = prose(1)
        rows.append((1000 + i, "\n".join([*map(" ".join, lines), footer]), "copies"))
    rows += [(2000 + i, f"{menu}\n{prose(30)}", "menus") for i in range(40)]
    got = {r.doc_id: r for r in line_frequency.quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    for i, text, host in rows:
        if host == "copies":
            assert got[i].kept and got[i].clean_text == text.removesuffix("\n" + footer)
        else:
            assert not got[i].kept and got[i].clean_text == text.split("\n")[-1]


def test_bit_sliced_links_match_brute_force():
    pick = np.random.default_rng(1)
    for size in (2, 63, 64, 65, 400):
        prints = pick.integers(0, 2**63, size, dtype=np.uint64)
        for i in range(1, size, 3):  # near copies of the one before
            prints[i] = prints[i - 1] ^ np.bitwise_or.reduce(np.uint64(1) << pick.integers(0, 64, 3).astype(np.uint64))
        group = np.sort(pick.integers(0, max(1, size // 40), size))
        parent = np.arange(size)
        a, b = np.nonzero((np.bitwise_count(prints[:, None] ^ prints[None]) <= 3) & (group[:, None] == group[None]))
        want = simhash.join_groups(parent.copy(), a, b)
        x, y = simhash.group_links(prints, group, 3)
        place = {int(p): i for i, p in enumerate(prints)}
        got = simhash.join_groups(parent.copy(), np.array([place[int(v)] for v in x], int), np.array([place[int(v)] for v in y], int))
        assert np.array_equal(want, got)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").unionByName(spark.createDataFrame([(900, 901)], "a bigint, b bigint"))
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 200)}, 901: 900}


def test_one_document_of_each_group_stays(spark, odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    # 3, 4 and 6 have no words and so are near duplicates of each other.
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 5, None]


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    models = char_models.fit_languages(docs.where("doc_id % 3 <> 1"))
    scored = char_models.score_languages(docs.where("doc_id % 3 = 1 and lang is not null"), models).collect()
    assert np.mean([r.lang == r.lang_pred for r in scored]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("qzx " * 50,)], "text string")
    got = char_models.score_languages(odd, models).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and not got[3].trusted


def test_language_models_keep_rare_letter_runs(spark):
    pick = random.Random(15)
    words = sorted("".join(chr(0x4E00 + pick.randrange(5000)) for _ in range(5)) for _ in range(160_000))
    docs = spark.createDataFrame([(" ".join(words[i:i + 4000]), "x") for i in range(0, len(words), 4000)], "text string, lang string")
    bits = [r.bits for r in char_models.score_languages(docs, char_models.fit_languages(docs)).collect()]
    assert max(bits) < 1.15 * min(bits)


def test_rare_languages_have_limits_too(spark, monkeypatch):
    common = spark.range(40_000).selectExpr("concat('abba cab ', repeat('bac ', id % 7)) as text", "'a' as lang")
    docs = common.unionByName(spark.createDataFrame([("xyz zyx xyz", "b")], "text string, lang string"))
    models = char_models.fit_languages(docs)
    odd = spark.createDataFrame([("xyz zyx xyz",), ("yyxx zzzz yyyxx",)], "text string")
    got = {r.text: (r.lang_pred, r.trusted) for r in char_models.score_languages(odd, models).collect()}
    assert got == {"xyz zyx xyz": ("b", True), "yyxx zzzz yyyxx": ("b", False)}
    # The same when no word is held by the workers and the table of letter runs is not sent whole.
    monkeypatch.setattr(char_models, "COMMON_WORDS", 0)
    monkeypatch.setattr(char_models, "SMALL_TABLE", 0)
    assert {r.text: (r.lang_pred, r.trusted) for r in char_models.score_languages(odd, models).collect()} == got


def test_shards_are_near_equal_and_gapless(spark):
    rows = [(i, "same text " * 20 if i % 3 == 0 else f"text {i} " * (i % 50)) for i in range(3000)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), 8, ranges=12).collect()
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert len(got) == 3000 and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_benchmark_passages_match_brute_force():
    pick = random.Random(9)
    word = lambda: pick.choice("ab cd ef gh é1 i".split())
    items = [" ".join(word() for _ in range(n)) for n in (1, 4, 9, 10, 14, 30, 0, 12)]
    index = decontamination.BenchmarkIndex([str(i) for i in range(len(items))], [t.encode() for t in items])
    for _ in range(200):
        text = " ".join(word() for _ in range(pick.randint(0, 60))) + " " + pick.choice(items)
        words, hit, found = text.split(), set(), set()
        for i, item in enumerate(items):
            run = item.split()
            for s in range(max(0, len(run) - 9) if len(run) > 10 else 1):
                part = run[s:s + 10]
                for at in range(len(words) - len(part) + 1 if part else 0):
                    if words[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(str(i))
        n, places, names = index.search(text.encode())
        assert (n, set(places.tolist()), set(names)) == (len(words), hit, found)


def test_several_benchmark_blocks_give_the_same(spark, odd_documents):
    bench = odd_documents.select(F.col("doc_id").alias("item_id"), "text")
    one, many = (decontamination.find_benchmark_passages(odd_documents.select("doc_id", "text"), bench, block_bytes=b) for b in (1 << 20, 20_000))
    assert sorted(map(str, one.withColumn("hit_words", F.array_sort("hit_words")).collect())) == sorted(
        map(str, many.withColumn("hit_words", F.array_sort("hit_words")).collect()))


def test_repeated_bytes_match_brute_force(spark, monkeypatch):
    pick = random.Random(11)
    make = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    shared = [make(70), make(49), make(200), "ab" * 60]
    rows = [(i, make(pick.randint(0, 90)) + "".join(pick.choice(shared) + make(pick.randint(0, 5)) for _ in range(pick.randint(0, 3)))) for i in range(60)]
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    seen = set()
    for i, text in rows:
        data = text.encode()
        gone = set()
        for s in range(len(data) - 49):
            if data[s:s + 50] in seen:
                gone.update(range(s, s + 50))
        seen |= {data[s:s + 50] for s in range(len(data) - 49)}
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        assert (bytes(got[i].kept), got[i].n_removed) == (kept, len(gone))
        assert got[i].n_spans == sum(j - 1 not in gone for j in gone)


@pytest.mark.parametrize("memo", [10, 400_000])
def test_tokens_equal_the_tokenizers_library(monkeypatch, memo):
    monkeypatch.setattr(byte_pairs, "MEMO_PARTS", memo)
    monkeypatch.setattr(byte_pairs, "MEMO_PAIRS", memo)
    coder = byte_pairs.BytePairs(byte_pairs.read_vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(13)
    letters = [chr(i) for i in range(400)] + list(" \n'stremdl0123abAB") * 8 + ["<|endoftext|>", "中", "😀", "'ll", "　"]
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 60))) for _ in range(3000)] + ["a" * 3000, " " * 4000, "the" * 999]
    texts += [" ".join(pick.choice(["x", "Heading", "-" * 80, "a" * pick.randint(65, 5000), "naïve", "été" * 40, "end"]) for _ in range(9)) for _ in range(60)]
    texts += ["".join(map(chr, range(256))), *(f"a{chr(i)}b {chr(i)}{chr(i)} 1{chr(i)}" for i in range(700))]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = coder.encode(text)
        assert ids == want.ids
        assert coder.decode(np.array(ids, np.int64)) == text


@pytest.mark.parametrize("memo", [10, 400_000])
def test_new_parts_of_many_texts_are_encoded_together(monkeypatch, memo):
    monkeypatch.setattr(byte_pairs, "MEMO_PARTS", memo)
    coder = byte_pairs.BytePairs(byte_pairs.read_vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick, alone, one = random.Random(17), [], coder.encode_part
    monkeypatch.setattr(coder, "encode_part", lambda part: alone.append(part) or one(part))
    letters = [chr(i) for i in range(33, 400)] + list("stremdlinghou") * 40 + ["中", "😀", "\x00", "Ā"]
    texts = [" ".join("".join(pick.choices(letters, k=pick.randint(1, 30))) for _ in range(20)) + "<|endoftext|>" for _ in range(300)]
    for _ in range(2):
        ids, sizes = coder.encode_texts(texts)
        want = library.encode_batch(texts, add_special_tokens=False)
        assert ids.tolist() == [i for w in want for i in w.ids]
        assert sizes.tolist() == [len(w.ids) for w in want]
    assert len(alone) <= 2 * byte_pairs.FEW


def test_main_text_leaves_furniture_out():
    # A made-up page with the usual parts around an article.
    article = ["A short heading", "This is the first paragraph of the article and it has & enough words to be sure of it.", "Short one.",
               "And this is the last paragraph, which is also long enough for the rules to see that it is text."]
    page = f"""<html><head><title>t</title><style>p{{}}</style></head><body><header><p>Site name</p></header>
      <nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class="cookie-notice"><p>We use cookies and that is all there is to say about it, as you know it is the law.</p></div>
      <article><h1>{article[0]}</h1><p>{article[1].replace('&', '&amp;')}<p>Short&nbsp;
      one.</p><script>var x = "</p>";</script><p>{article[3]}</p></article>
      <div id=comments><p>I am a reader and this is what I have to say about the article, which was good.</p></div>
      <form><p>Your name</p></form><footer>&copy; all of it</footer>"""
    assert main_text.main_blocks(main_text.blocks_of(page)) == article
    assert main_text.main_blocks(main_text.blocks_of("")) == []


def test_main_text_goes_on_after_long_and_stray_quotes():
    text = "This is the text of the article, and it is long enough for the rules to see that it is text."
    for tag in (f'<img src="data:image/png;base64,{"iVBORw0KGgo" * 9000}">', f"<img alt='{'a > b ' * 9000}'>", '<img alt="5" tall">', '<img alt=5">'):
        page = f'<p>{text}</p>{tag}<p>{text}</p><a href="x">More</a><p>{text}</p>'
        assert main_text.main_blocks(main_text.blocks_of(page)).count(text) == 3
    assert main_text.main_blocks(main_text.blocks_of(f'<p>{text}</p><img alt="never closed><p>{text}</p>')) == [text, text]


@pytest.mark.parametrize("around", [
    '<div class="has-sidebar">{}</div>', '<form id="page" action="/">{}</form>', '<form><div class="with-sidebar share">{}</div></form>',
    '<div class="widget"><main>{}</main></div>', "{}"])
@pytest.mark.parametrize("article", ["<article><p>{}</p></article>", "<div><h1>A heading</h1><p>{}</p></div>"])
def test_main_text_is_found_inside_named_parts(around, article):
    # Made-up pages: a short article among notices and long comments, all inside a wrapper.
    text = "This is the text of the article, and it is long enough for the rules to see that it is text."
    note = "<div class=cookie-notice><p>We use cookies and that is all there is to say about it, as you know it is the law.</p></div>"
    comment = "<article class=comment><p>I am a reader and this is what I have to say about the article, which was good.</p></article>"
    page = note + around.format(article.format(text) + "<div class=sidebar><p>All of the news that you may have missed in the last week is here for you.</p></div>"
                                + f"<div id=comments>{comment * 3}</div>") + "<footer>The end</footer>"
    assert [b for b in main_text.main_blocks(main_text.blocks_of(page)) if b != "A heading"] == [text]
    assert main_text.main_blocks(main_text.blocks_of(f"<nav>Home</nav>{note}")) == []
