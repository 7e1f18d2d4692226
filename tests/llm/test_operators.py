"""Text operators against brute-force versions, on small rows made up here.

All texts, "secrets", addresses and insults are invented for these tests."""

import hashlib
import os
import random
import re
import time
import weakref
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import decontamination, exact_dedup, html_text, language, packing, range_coding, secrets, simhash, toxicity, url_reputation
from tidewater.llm.shared import free_kept, kept
from tidewater.llm.tokens import TextEncoder, tokenizer_file

DOCS = "doc_id long, text string, keep_id string, lang string"  # keep_id: an extra column whose name clashes


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("word_bpe_49k.json")


def _texts(count, seed=1):
    pick = random.Random(seed)
    words = ["river", "Stone", "cloud,", "lamp.", "été", "Über", "don't", "x-1", "the", "of", "😀", "a\tb", "_id", "“q”"]
    texts = [" ".join(pick.choice(words) + pick.choice(["", "", str(pick.randrange(50))]) for _ in range(pick.randrange(1, 400))) for _ in range(count)]
    return [*texts, None, "", " \n\t ", "one", "two words", "word " * 9000, "<|endoftext|> é x"]


def _docs(spark, texts):
    return spark.createDataFrame([(k, text, "x", None) for k, text in enumerate(texts)], DOCS).repartition(3)


def _ids(path, texts):
    return [[*encoding.ids, 2] for encoding in Tokenizer.from_file(path).encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_encoder_equals_the_tokenizer(tokenizer_path):
    texts = _texts(60)
    got = TextEncoder(tokenizer_path).encode([(text or "").encode() for text in texts], 2)
    assert [ids.tolist() for ids in got] == _ids(tokenizer_path, texts)


def test_token_file_round_trip(spark, scratch, tokenizer_path):
    texts, path = _texts(60), os.path.join(scratch, "token-file")
    range_coding.write_token_file(_docs(spark, texts), path, tokenizer_path)
    rows = range_coding.read_token_file(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, _ids(tokenizer_path, texts), strict=True):
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    range_coding.write_token_file(_docs(spark, texts).limit(0), path + "-empty", tokenizer_path)
    assert range_coding.read_token_file(spark, path + "-empty").count() == 0


def test_block_decodes_from_any_checkpoint():
    ids = np.random.default_rng(3).zipf(1.3, 3 * range_coding.LANES * range_coding.CHECKPOINT_STEPS + 77) % 5000
    table = range_coding.Table.of(ids)
    words, states = range_coding.encode_block(ids, table)
    for checkpoint in range(4):
        first = checkpoint * range_coding.LANES * range_coding.CHECKPOINT_STEPS
        assert (range_coding.decode_block(words, states, table, len(ids), checkpoint) == ids[first:]).all()


def test_damaged_block_is_refused(spark, scratch, tokenizer_path):
    path = os.path.join(scratch, "token-file-damaged")
    range_coding.write_token_file(_docs(spark, ["some words here"]), path, tokenizer_path)
    blocks = F.transform("blocks", lambda block: block.withField("crc32", block["crc32"] + 1))
    spark.read.parquet(path).withColumn("blocks", blocks).write.parquet(path + "-changed")
    with pytest.raises(Exception, match="is damaged"):
        range_coding.read_token_file(spark, path + "-changed").collect()


def test_packing_places_every_token_once(spark, tokenizer_path):
    texts = _texts(80, seed=4)
    expected = _ids(tokenizer_path, texts)
    pieces = packing.pack_documents(_docs(spark, texts), tokenizer_path, window=256).collect()
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        ids = expected[piece["doc_id"]]
        assert piece["doc_tokens"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids[piece["start"]:piece["start"] + piece["length"]], "<u4"))
        by_doc.setdefault(piece["doc_id"], []).append((piece["start"], piece["length"]))
        by_sequence.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for parts in [*by_doc.values(), *by_sequence.values()]:
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [start for start, _ in sorted(parts)] == [0, *ends[:-1]]
    assert {k: sum(length for _, length in parts) for k, parts in by_doc.items()} == {k: len(ids) for k, ids in enumerate(expected)}
    fills = [sum(length for _, length in parts) for parts in by_sequence.values()]
    assert all(fill <= 256 and fill & (fill - 1) == 0 for fill in fills)  # nothing to pad


@pytest.mark.parametrize("content_hash", [exact_dedup.md5_hash, lambda body: F.crc32(body.cast("binary")) % 3])
def test_exact_groups_even_when_hashes_collide(spark, content_hash):
    texts = [*_texts(20), "a b", "ab", " a\nb ", "a b", "AB", "x y", "xy"]
    got = exact_dedup.duplicate_groups(_docs(spark, texts), content_hash=content_hash).collect()
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append(k)
    expected = {(k, keep, len(ids), k == keep, hashlib.sha256(body.encode()).hexdigest()) for body, ids in groups.items()
                for keep in [min(ids, key=lambda k: (-len(texts[k] or ""), k))] for k in ids}
    assert {tuple(row) for row in got} == expected and len(got) == len(texts)
    kept = exact_dedup.drop_exact_copies(_docs(spark, texts))
    assert {row["doc_id"] for row in kept.collect()} == {row[1] for row in expected}
    assert kept.columns == ["doc_id", "text", "keep_id", "lang"]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, simhash.drop_near_copies])
def test_copies_are_dropped_by_row_whatever_their_ids(spark, drop):
    river, stone, cloud, lamp = (" ".join(f"{word}{k}" for k in range(40)) for word in ("river", "stone", "cloud", "lamp"))
    rows = [(1, river), (None, river), (None, stone), (2, river), (2, cloud), (3, lamp), (3, lamp), (None, "moss"), (None, "moss")]
    # the other columns' names are those that the operators would like to use
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, _row_key string, _LISTED_id string").repartition(3)
    kept = drop(docs)
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()), key=str) == sorted([(1, river), (None, stone), (2, cloud), (3, lamp), (None, "moss")], key=str)
    assert kept.columns == docs.columns and kept.where("_row_key = 'x' AND _LISTED_id = 'y'").count() == 5


def _slow_fingerprint(text):
    words = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = [word for word in re.split("[ \t-\r]+", words) if word]
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_near_duplicate_components(spark):
    texts = _texts(25)
    texts += [text + " end" for text in texts[:25]] + [texts[3], "ONE", "Two  Words"]
    marks = [_slow_fingerprint(text) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in root:
            for b, mark in enumerate(marks):
                if (mark ^ marks[a]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
        root = [root[k] for k in root]
    got = simhash.near_duplicate_groups(_docs(spark, texts)).collect()
    assert {tuple(row) for row in got} == {(k, f"{mark:016x}", root[k]) for k, mark in enumerate(marks)}
    assert simhash.near_duplicate_groups(_docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_no_near_fingerprint_is_missed(spark, distance):
    pick = random.Random(distance)
    marks = {pick.getrandbits(64) for _ in range(60)}
    marks |= {mark ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(6))) for mark in marks for _ in range(3)}
    signed = sorted(mark - (mark >> 63 << 64) for mark in marks)
    pairs = simhash.near_pairs(spark.createDataFrame([(mark, k) for k, mark in enumerate(signed)], "fp long, id long"), distance)
    expected = {frozenset((a, b)) for a in range(len(signed)) for b in range(a) if ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= distance}
    assert {frozenset(row) for row in pairs.collect()} == expected


def test_items_inside_long_documents(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(pick.choice([5, 9, 14, 30, 70]))] for _ in range(40)]
    texts = []
    for k, item in enumerate(items):
        copy = item[:max(5, int(len(item) * 0.95))] if k % 3 else item[:len(item) // 2]  # every third only in half
        texts.append(" ".join([word() for _ in range(pick.randrange(3000))] + [w.upper() + "," for w in copy] + [word() for _ in range(pick.randrange(3000))]))
    rows = [(k, " ".join(item)) for k, item in enumerate(items)] + [(90, None), (91, ""), (92, "too short"), (0, " ".join(items[0]))]
    grams = lambda text: {tuple(words[k:k + 5]) for words in [decontamination.words_of(text or "")] for k in range(len(words) - 4)}
    docs, wanted = _docs(spark, [*texts, None, ""]), spark.createDataFrame(rows, "item_id long, text string")
    expected = {(d, k) for d, text in enumerate(texts) for held in [grams(text)] for k, item in rows if grams(item) and len(grams(item) & held) >= 0.8 * len(grams(item))}
    for block_chars in (8_000_000, 2_000):  # one block of items, and several
        got = decontamination.contained_items(docs, wanted, block_chars=block_chars).collect()
        assert sorted((row["doc_id"], row["item_id"]) for row in got) == sorted(expected)
    clean = decontamination.drop_contaminated(docs, wanted)
    assert {row["doc_id"] for row in clean.collect()} == set(range(len(texts) + 2)) - {d for d, _ in expected}
    assert decontamination.contained_items(docs, wanted.limit(0)).count() == 0


def test_no_short_item_is_missed():
    pick = random.Random(12)
    words = lambda n: ["".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    items = [words(5 + k % 4) for k in range(400)]
    index = decontamination.ItemIndex(5)
    for k, item in enumerate(items):
        index.add(k, " ".join(item))
    for k, item in enumerate(items):
        assert index.contained(" ".join([*words(pick.randrange(60)), *item, *words(60)]), 0.8) == [(k, 1.0)]


def test_items_that_share_an_id_are_all_found():
    rows = [(1, "where does the old river begin"), (1, "it begins under the grey stone"), (None, "one two three four five"), (None, "six seven eight nine ten")]
    index = decontamination.ItemIndex(5)
    for item_id, text in rows:
        index.add(item_id, text)
    for item_id, text in rows:
        assert index.contained(f"They say: {text}, and so on.", 0.8) == [(item_id, 1.0)]


def test_languages_of_plain_and_mixed_texts(spark):
    pick = random.Random(2)
    vocabulary = {"aa": ["kalo", "miru", "tesa", "kiro"], "bb": ["schtor", "wengen", "pfluch"], "cc": ["çette", "élanou", "queaux"]}
    text = lambda lang, n: " ".join(pick.choice(vocabulary[lang]) for _ in range(n))
    rows = [(k, text(lang, 60), None, lang) for k, lang in enumerate(list(vocabulary) * 15)]
    model = language.train(spark.createDataFrame(rows + [(900, "kalo", None, None)], DOCS))
    asked = [(1, text("aa", 30).upper(), None, "bb"), (2, text("bb", 60) + " " + text("cc", 30), None, None), (3, None, None, None), (4, "12 -- !", None, None)]
    got = {row["doc_id"]: row for row in language.predict(spark.createDataFrame(asked, DOCS), model).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert [part["lang"] for part in got[2]["languages"]] == ["bb", "cc"] and 0.5 < got[2]["score"] < 0.8 and got[3]["score"] == 0
    assert len(got[1]["languages"]) == 1
    empty = language.train(spark.createDataFrame([], DOCS))
    assert {row["lang_pred"] for row in language.predict(spark.createDataFrame(asked, DOCS), empty).collect()} == {"und"}


def test_pairs_of_terms_count_beyond_their_sum():
    pick = random.Random(6)
    rows, labels = [], []
    for k in range(1200):
        told = {0: ["grub"], 1: ["folk"], 2: ["grub", "folk"], 3: []}[k % 4]  # toxic only together
        rows.append(toxicity.hashed_terms(" ".join(told + [f"word{pick.randrange(400)}" for _ in range(20)])))
        labels.append(int(k % 4 == 2))
    model = toxicity.fit(rows, np.array(labels), epochs=40)
    place = lambda text: np.flatnonzero(np.isin(model.terms, toxicity.hashed_terms(text)))
    assert model.margin(place("grub folk")) > 1 and max(model.margin(place("grub")), model.margin(place("folk")), model.margin(place(""))) < -1


def test_a_pair_counts_when_each_word_is_evenly_spread():
    pick = random.Random(6)
    rows, labels = [], []
    for k in range(1200):
        told = [["grub"], ["folk"], ["grub", "folk"], []][k % 4]  # each word is in half of either label's rows
        rows.append(toxicity.hashed_terms(" ".join(told + ["".join(pick.choice("abcdefgh") for _ in range(3)) for _ in range(20)])))
        labels.append(int(k % 4 > 1))
    model = toxicity.fit(rows, np.array(labels), epochs=40)
    margin = lambda text: model.margin(np.flatnonzero(np.isin(model.terms, toxicity.hashed_terms(text))))
    assert min(margin("grub folk"), margin("")) > 1 and max(margin("grub"), margin("folk")) < -1


def test_toxicity_scores_and_filter(spark):
    pick = random.Random(7)
    texts = [" ".join([pick.choice(["river", "stone", "cloud", "lamp"]) for _ in range(30)] + (["Grubhead"] if k % 5 == 0 else [])) for k in range(200)] + [None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(k, None if k == 7 else int(k % 5 == 0)) for k in range(150)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(docs, model).collect()}
    assert len(scores) == len(texts) and {k for k, score in scores.items() if score >= 0.7} == set(range(0, 200, 5))
    assert {row["doc_id"] for row in toxicity.drop_toxic(docs, model, 0.7).collect()} == set(range(202)) - set(range(0, 200, 5))
    assert toxicity.train(docs, labels.where("toxic = 0")) is None
    assert {row["score"] for row in toxicity.score(docs, None).collect()} == {0.0}


def test_url_parts_rules_and_reputation(spark):
    rules = [url_reputation.Rule("allow", "org/"), url_reputation.Rule("block", "a.org/es/")]
    urls = ["http://X.A.org/es/1?q", "https://a.org/en#t", "http://a.org", "http://notorg/es/", None, "a.org/es/", "ftp://h.net?x/y"]
    urls += ["http://good.b.co.uk/1", "http://bad.c.net/1", "http://new.c.net/1"]
    outcomes = [(f"http://{host}/{k}", int(k < good)) for host, good in [("good.b.co.uk", 38), ("bad.c.net", 2), ("other.c.net", 5)] for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = spark.createDataFrame(outcomes + [("http://new.c.net/1", None)], "url string, good int")
    got = {row["page_id"]: row for row in url_reputation.judge_urls(pages, seen, rules).collect()}
    assert [(got[k]["host"], got[k]["path"], got[k]["rule"]) for k in range(7)] == [
        ("x.a.org", "/es/1", "a.org/es/"), ("a.org", "/en", "org/"), ("a.org", "", None), ("notorg", "/es/", None), ("", "", None), ("", "", None), ("h.net", "", None)]
    assert [got[k]["verdict"] for k in (0, 1, 7, 8, 9)] == ["block", "allow", "allow", "block", "block"]
    assert got[8]["share"] < got[9]["share"] < got[7]["share"]
    assert url_reputation.judge_urls(pages, seen.limit(0), rules).count() == len(urls)


def test_secret_candidates_and_forest(spark):
    pick = random.Random(9)
    value = lambda alphabet, n: "".join(pick.choice(alphabet) for _ in range(n)) + "7"
    texts = [f'then token = "{value("0123456789abcdef", 31)}" follows' if k % 2 else f"order {value('0123456789', 19)} shipped" for k in range(80)]
    docs = spark.createDataFrame([(k, text, "a/b.py") for k, text in enumerate([*texts, None, "", "plain words only"])], "doc_id long, text string, source string")
    found = secrets.candidates(docs)
    first = found.where("doc_id = 1").first()
    assert (first["before"], first["mark"], first["after"], len(first["candidate"])) == ("token", ' = "', "follows", 32)
    labelled = found.where("doc_id < 60").withColumn("label", (F.col("doc_id") % 2).cast("int"))
    prose = secrets.learn_prose(docs)
    assert {"then", "token", "order", "shipped"} <= set(prose.words) and len(prose.transitions) == 36 * 36
    assert {row["doc_id"] for row in secrets.judge(found, labelled, prose).where("is_secret").collect()} == set(range(1, 80, 2))
    assert secrets.judge(found, labelled.limit(0), prose).where("score is null and is_secret").count() == 80


def test_announced_values_of_any_kind_are_candidates(spark):
    # made-up credentials
    texts = {'password = "Tr0ub4dor&3" # old': ["Tr0ub4dor&3"], "pwd: hunter, then": ["hunter"], "DB_PASSWD='a b c'": ["a b c"], '{"api_key": "x!y", "n": 3}': ["x!y"],
             "at 12:30 a = 5": [], "token=0123456789abcdef0123 and 0123456789abcdef0123": ["0123456789abcdef0123"] * 2,
             'password        = "hunter2"': ["hunter2"], 'db_password_for_the_reporting_replica = "hunter2"': ["hunter2"], "a/b.token := x1; y": ["x1"],
             "key" * 30_000 + " " * 90_000 + "= v": ["v"], "key " * 50_000: [], 'password = ""': []}
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], "doc_id long, text string, source string")
    found = secrets.candidates(docs).orderBy("doc_id", "number").collect()
    assert [[row["candidate"] for row in found if row["doc_id"] == k] for k in range(len(texts))] == list(texts.values())


def test_the_word_beside_a_long_run_may_be_far_away(spark):
    docs = spark.createDataFrame([(1, "commit" + " " * 500 + "0123456789abcdef0123" + " " * 500 + "merged", None)], "doc_id long, text string, source string")
    row = secrets.candidates(docs).first()
    assert (row["candidate"], row["before"], row["after"]) == ("0123456789abcdef0123", "commit", "merged")


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<div class="cookie-notice">We use cookies on this site, accept them all now please.</div>
<nav><ul><li><a href="/">Home</a><li><a href="/x">Other</a></ul></nav>
<div id="{outer}"><{tag}><header><h1>Head &amp; line</h1></header><p><b>First part
 of&nbsp;it<br>goes on, with a <a href="/y">link</a>.<p>Second paragraph, which is long enough to count.</p><ul><li>one<li>two</ul>
<div class="comments"><p>I disagree with this article completely, says a reader at length.</p></div></{tag}></div>
<aside><p>Also read this other story about something else entirely.</p></aside><form><label>Mail</label><input></form>
<footer>&copy; someone</footer></body></html>"""


def test_main_text_of_pages(spark):
    expected = "Head & line\nFirst part of it goes on, with a link.\nSecond paragraph, which is long enough to count.\none\ntwo"
    assert html_text.main_text(PAGE.format(tag="article", outer="x")) == expected
    plain = html_text.main_text(PAGE.format(tag="div", outer="x"))
    assert "Second paragraph" in plain and not re.search("cookies|Home|disagree|other story|Mail|someone", plain)
    assert html_text.main_text("just text") == "just text" and html_text.main_text("<p>a < b &lt; c") == "a < b < c"
    rows = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<body></body>"), (4, "u", "<p>é"), (4, "u", "<p>é")], "page_id long, url string, html string")
    assert sorted((row["page_id"], row["text"], row["n_chars"]) for row in html_text.extract_main_text(rows).collect()) == [
        (1, "", 0), (2, "", 0), (3, "", 0), (4, "é", 1), (4, "é", 1)]


def test_density_chooses_the_text_with_and_without_article_elements():
    story = [f"Paragraph {k} tells at some length what happened next in the town by the river." for k in range(6)]
    paragraphs = lambda some: "".join(f"<p>{text}</p>" for text in some)
    links = "<ul>" + "".join(f'<li><a href="/{k}">Another story number {k}</a></li>' for k in range(8)) + "</ul>"
    parts = f"<article>{paragraphs(story[:3])}</article><article>{paragraphs(story[3:])}</article>"
    for page in (parts, f"<main>{parts}{links}</main>", f"<main>{paragraphs(story)}{links}</main>", f"<div><div>{paragraphs(story)}</div>{links}</div>",
                 f"<div>{story[0]}<div>{paragraphs(story[1:5])}</div>{story[5]}</div>{links}"):
        assert html_text.main_text(f"<body>{page}</body>") == "\n".join(story)


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="content with-sidebar"', 'div class="has-comments"', "form"])
@pytest.mark.parametrize("tag", ["article", "main", "section"])
def test_wrappers_named_after_the_layout_keep_their_article(wrapper, tag):
    story = [f"Paragraph {k} tells at some length what happened next in the town by the river." for k in range(4)]
    text = "".join(f"<p>{part}</p>" for part in story)
    extra = '<div class="sidebar"><p>Also read what we wrote last week.</p></div><div class="comments"><p>' + "I disagree with all of it. " * 40 + "</p></div>"
    end = wrapper.split()[0]
    for page in (f"<{wrapper}><{tag}>{text}</{tag}>{extra}</{end}>", f"<{tag}><{wrapper}>{text}{extra}</{end}></{tag}>"):
        assert html_text.main_text(f'<body><div class="cookie-notice">We use cookies.</div>{page}</body>') == "\n".join(story)


@pytest.mark.parametrize("part", [
    '<h2 class="section-header">What the river did</h2>', '<section class="share-prices"><p>Prices rose for the third week.</p></section>',
    '<p><a href="/a">The first report</a> and <a href="/b">the second report</a></p>',
    '<ul><li><a href="/a">A source</a></li><li><a href="/b">Another source</a></li></ul>', '<h3 class="related"><a href="/a">Its</a> <a href="/b">neighbours</a></h3>'])
def test_article_text_isnt_taken_for_boilerplate(part):
    story = [f"Paragraph {k} tells at some length what happened next in the town by the river." for k in range(4)]
    text = html_text.main_text(f"<body><nav><a href='/'>Home</a></nav><article>{''.join(f'<p>{t}</p>' for t in story)}{part}</article></body>")
    words = " ".join(re.sub("<[^>]*>", " ", part).split())
    assert " ".join(text.split()) == " ".join([*story, words])


@pytest.mark.parametrize("piece", ["a <b ", "<!x ", "<b '", '<b "> \' ', "</script ", "<p <a ", "<script>", "<", "<b>", "<i><b></i>"])
def test_parsing_malformed_pages_takes_linear_time(piece):
    began = time.process_time()
    html_text.main_text(piece * (300_000 // len(piece)))
    assert time.process_time() - began < 10


def test_workers_free_what_earlier_stages_kept(tokenizer_path):
    encoder = weakref.ref(kept(tokenizer_path, lambda: TextEncoder(tokenizer_path)))
    assert kept(tokenizer_path, lambda: None) is encoder()
    free_kept()
    assert encoder() is None
