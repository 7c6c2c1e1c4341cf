"""The text operators against plain Python models, on small tables and on rows made up here."""

import gzip
import hashlib
import os
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dayload.llm import decontaminate, language, line_templates, pieces, repeats, repetition, secrets, shingle_join, url_filter, warc
from dayload.llm.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(frame):
    return [row.asDict() for row in frame.collect()]


def texts_of(frame):
    return [(row["doc_id"], row["text"]) for row in frame.select("doc_id", "text").collect()]


def assert_same(found, expected):
    key = lambda row: repr(row)
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_quality_counts(table):
    expected = []
    for doc, text in texts_of(table):
        text = text or ""
        words = WORDS.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated), failed))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = repetition.quality_rules(table)
    assert_same([tuple(row) for row in found.select(names).collect()], expected)
    assert found.where("kept and base_failed").count() == 0


def test_base_secrets(table):
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for doc, text in texts_of(table):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        expected.append((doc, hashlib.sha256(listed.encode()).hexdigest()))
    found = secrets.find_secrets(table, secrets.fit(table)).select("doc_id", "base_sha256")
    assert_same([tuple(row) for row in found.collect()], expected)


def test_random_field_finds_secrets_without_a_pattern():
    # Credentials and sentences made up for this test.
    known = [f"the server said password={hashlib.md5(str(i).encode()).hexdigest()} and went on" for i in range(60)]
    field = secrets.train(known + ["plain words in a row and nothing else at all"] * 60)
    hidden = hashlib.md5(b"other").hexdigest().replace("a", "G").replace("0", "H").replace("3", "K")
    text = f"the server said credential={hidden} and went on"
    (spans,) = secrets.scan([text], field)
    assert [(text[start:end]) for start, kind, end in spans if kind == 3] == [hidden]


def test_disguised_secrets_keep_their_places():
    # Credentials made up for this test.
    text = 'é "token" : "q8Zr5Tn2Lw9Xc4Vb" and 0123456789abcdef0123, password=secret=abcdefghijklmnop.'
    spans = secrets._values(text, secrets.scan([text], None)[0])
    hidden, moved = secrets.disguised(text, spans, 1)
    assert secrets.scan([hidden], None) == [[]]
    assert len(moved) == len(spans) == 3 and hidden.startswith("é ") and hidden.count(" and ") == 1
    for _, new_start, new_end in moved:
        assert hidden[new_start:new_end].isalnum() and 16 <= new_end - new_start <= 64


def test_random_field_finds_planted_secrets(spark, data_dir):
    # Credentials made up for this test, planted in real texts; no pattern fits them.
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    field = secrets.fit(docs)
    clean = [text for _, text in texts_of(docs) if text and len(text) > 200 and not secrets.scan([text], None)[0]][:200]
    assert sum(bool(spans) for spans in secrets.scan(clean, field)) <= len(clean) // 100
    draw, found = random.Random(5), 0
    for k, text in enumerate(clean):
        value = "".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(20, 44)))
        name = ("pwd=", "credential: ", 'private_key = "', "Authorization: Bearer ")[k % 4]
        at = text.index(" ", len(text) // 2) if " " in text[len(text) // 2 :] else len(text)
        planted = f"{text[:at]} {name}{value} {text[at:]}"
        assert not secrets.scan([planted], None)[0]
        start = planted.index(value)
        found += (start, 3, start + len(value)) in secrets.scan([planted], field)[0]
    assert found >= 0.9 * len(clean)


def test_random_field_learns_from_rare_matches(spark, monkeypatch):
    # Credentials made up for this test: one long text of many has them.
    monkeypatch.setattr(secrets, "SAMPLE_OTHERS", 20)
    texts = [f"plain words of text {i}" for i in range(400)] + ["some words\n" * 3000 + "password = q8Zr5Tn2Lw9Xc4Vb\n" * 5]
    assert secrets.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")) is not None
    assert secrets.fit(spark.createDataFrame(list(enumerate(texts[:400])), "doc_id bigint, text string")) is None


def test_contamination(table, spark):
    # Item texts made up for this test: short, shared, null and wordless ones, and one without a name.
    items = [(1, "a b"), (2, "A B"), (3, None), (4, "--"), (None, "c"), (5, "word " * 20), (6, "the of and in")]
    own = [(100 + doc, text[:400]) for doc, text in texts_of(table)[:40] if text and doc]
    benchmark = spark.createDataFrame(items + own, "item_id bigint, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {}
    for item, text in items + own:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            phrases.setdefault(tuple(words[i : i + size]), set()).add(item)
    expected = []
    for doc, text in texts_of(table):
        words, hit, names = split(text), set(), set()
        for size in {len(phrase) for phrase in phrases}:
            for i in range(len(words) - size + 1):
                if (own_items := phrases.get(tuple(words[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    names |= own_items
        expected.append((doc, len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    for pass_chars in (1 << 20, 2000):
        found = decontaminate.find_contamination(table, benchmark, pass_chars=pass_chars)
        assert_same([(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in rows(found)], expected)


def test_near_duplicates(table):
    size, percent = 3, 90
    sets, groups = {}, {}
    for doc, text in texts_of(table):
        words = WORDS.findall(lower(text))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    for doc in sorted(d for d in sets if d is not None):
        linked = {d for d in groups if (s := len(sets[d] & sets[doc])) and 100 * s >= percent * len(sets[d] | sets[doc])}
        labels = {groups[d] for d in linked} | {doc}
        groups |= {d: min(labels) for d in (*groups, doc) if groups.get(d, doc) in labels}
    expected = [(doc, len(sets[doc]), groups.get(doc)) for doc, _ in texts_of(table)]
    found = shingle_join.near_duplicates(table, shingle_join.Rule(size, percent))
    assert_same([(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows(found)], expected)


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (None, 5)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in rows(components(chain))}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


@pytest.mark.parametrize("group_bytes", [1 << 20, 2000])
def test_repeats(table, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    texts = [(doc, (text or "").encode()) for doc, text in texts_of(table)]
    strings = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    expected = []
    for doc, text in texts:
        flags = bytearray(len(text))
        end = 0
        for i in range(len(text) - 199):
            if strings[text[i : i + 200]] > 1:
                flags[max(i, end) : i + 200] = b"\1" * (i + 200 - max(i, end))
                end = i + 200
        kept = bytes(b for b, gone in zip(text, flags) if not gone)
        expected.append((doc, len(text), sum(flags), len(re.findall(b"\1+", bytes(flags))), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(table).drop("spans")
    assert_same([tuple(row) for row in found.collect()], expected)


def test_language_on_held_out_documents(documents, odd_rows):
    model = language.fit(documents.where(~language.held_out()))
    tried = documents.where(language.held_out())
    found = {r["doc_id"]: r["lang_pred"] for r in rows(language.identify(tried, model))}
    right = [found[r["doc_id"]] == r["lang"] for r in rows(tried)]
    assert sum(right) >= 0.95 * len(right)
    odd = rows(language.identify(odd_rows, model))
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in odd)
    nothing = language.fit(odd_rows.limit(0).selectExpr("doc_id", "text", "text lang"))
    assert {r["lang_pred"] for r in rows(language.identify(odd_rows, nothing))} == {"und"}


def test_texts_in_an_unlearned_language_are_rejected(documents):
    model = language.fit(documents.where("lang <> 'de'"))
    found = {r["doc_id"]: r["accepted"] for r in rows(language.identify(documents, model))}
    labels = {r["doc_id"]: r["lang"] for r in rows(documents)}
    other = [found[doc] for doc, label in labels.items() if label == "de"]
    known = [found[doc] for doc, label in labels.items() if label != "de"]
    assert other and sum(other) <= 0.1 * len(other) and sum(known) >= 0.95 * len(known)


def test_pieces_restore_every_text(table):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in rows(pieces.tokenize(table, vocabulary)):
        assert row["restored"] is (None if row["token_ids"] is None else True)


def test_pieces_have_the_highest_score():
    # A vocabulary made up for this test; single letters guarantee that every text can be cut.
    scores = {"a": -3.0, "b": -3.5, " ": -2.0, "ab": -4.0, "ba": -5.0, "aba": -6.5, " a": -4.5, "bab": -6.2}
    known = pieces.Vocabulary(["", *scores], [0.0, *scores.values()], [b"?", *(p.encode() for p in scores)], [], 0)
    encoder = pieces.Encoder(known)

    def best(text):
        return max((scores[text[:n]] + best(text[n:]) for n in (1, 2, 3) if text[:n] in scores and len(text) >= n), default=-99) if text else 0.0

    for text in ("a", "abab", "babab aba", "aabba ab abab", "bbb  aaa"):
        ids = [known.pieces[i] for i in encoder.segment(text)]
        assert "".join(ids) == text and sum(scores[p] for p in ids) == pytest.approx(best(text))
    assert encoder.segment("axxa") == [1, 0, 1]


def test_recurring_lines(spark, odd_rows):
    # Lines made up for this test.
    log = "connection from {} was closed by the remote host after timeout {}"
    docs = [(i, f"own text number {chr(97 + i)} stays\n{log.format(name, i)}\nall rights reserved here") for i, name in enumerate(["ann", "bob", "cat", "dan"])]
    found = {r["doc_id"]: r for r in rows(line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id bigint, text string")))}
    assert found[0]["text"] == docs[0][1]
    assert [found[i]["text"] for i in (1, 2, 3)] == [docs[i][1].split("\n")[0] for i in (1, 2, 3)]
    assert found[3]["n_dropped_lines"] == 2
    odd = line_templates.drop_recurring_lines(odd_rows)
    assert odd.columns == [*odd_rows.columns, "n_dropped_lines"] and odd.count() == odd_rows.count()
    assert line_templates.drop_recurring_lines(odd_rows.limit(0)).count() == 0


def without_recurring_lines(spark, texts):
    found = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    return [r["text"] for r in sorted(rows(found), key=lambda r: r["doc_id"])]


def test_long_lines_recur_from_two_documents_on(spark):
    # Lines made up for this test.
    plain = "the keeper of the old lighthouse wrote down every ship that passed the northern cape before the winter storms"
    dated = "in 1871 the keeper of the old lighthouse wrote down 212 ships that passed the northern cape before the storms"
    short = "back to the top"
    found = without_recurring_lines(spark, [f"{plain}\n{dated}\n{short}", f"{plain}\n{dated}\n{short}", dated.replace("212", "340")])
    assert found[0] == f"{plain}\n{dated}\n{short}" and found[1] == short
    assert without_recurring_lines(spark, [dated, dated, "other"]) == [dated, "", "other"]
    assert without_recurring_lines(spark, [dated, dated.replace("212", "340")]) == [dated, dated.replace("212", "340")]


def test_frequent_variants_share_a_template(spark):
    # Lines made up for this test: some names stand in many documents, one in a single document.
    names = ["ann"] * 4 + ["bob"] * 5 + ["cat"]
    found = without_recurring_lines(spark, [f"connection from {name} was closed by the remote host" for name in names])
    assert found == ["connection from ann was closed by the remote host"] + [""] * 9


def test_lines_without_spaces_recur(spark):
    # Lines made up for this test.
    notice, title = "版权所有，未经许可不得转载本网站内容。", "目录"
    found = without_recurring_lines(spark, [f"{notice}\n{title}\n第{i}页" for i in "一二三"])
    assert found == [f"{notice}\n{title}\n第一页", f"{title}\n第二页", f"{title}\n第三页"]


def test_url_rules_and_models(spark):
    urls = [None, "", "no scheme", "HTTP://Sub.EXAMPLE.org/es/a?x", "http://example.org/en/12#t", "http://a.org", "http://x.com/de/1",
            "http://x.com/fr/1", "http://notorg/x", "http://x.com?q=/de/", "http://b.net/" + "y" * 3000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumnRenamed("extra", "score")
    found = {r["page_id"]: r for r in rows(url_filter.filter_urls(pages))}
    assert [found[i]["rule"] for i in range(11)] == [None, None, None, "example.org/es/", "example.org/en/1", None, "com/de/", "com/fr/", None, None, None]
    assert (found[3]["host"], found[3]["path"]) == ("sub.example.org", "/es/a") and (found[2]["host"], found[2]["path"]) == ("", "")
    assert [found[i]["verdict"] for i in (3, 4, 6, 7)] == ["block", "block", "block", "allow"]
    assert {r["verdict"] for r in found.values()} <= {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_url_models_follow_their_examples(spark):
    # Hosts made up for this test: one kind is always allowed, the other always blocked.
    good = [f"http://library{i}.com/fr/books{i % 7}" for i in range(80)]
    bad = [f"http://casino{i}.com/de/jackpot{i % 7}" for i in range(80)]
    new = ["http://library.net/books3", "http://casino.net/jackpot3"]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id bigint, url string")
    found = {r["page_id"]: r["verdict"] for r in rows(url_filter.filter_urls(pages))}
    assert (found[160], found[161]) == ("allow", "block")


def test_warc_derivatives(spark):
    # Responses made up for this test.
    page = b"<title>T&amp;C</title><script>x('<p>')</script><p>One <b>two</b></p><!-- <p>no --><a href='a>b'>three</a>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: yes\r\n\r\n" + page
    kind = "record_id string, target_uri string, date string, block binary, header int"
    source = spark.createDataFrame([("<urn:uuid:1>", "http://a.b/", "2025-01-01T00:00:00Z", block, 1), (None, None, None, None, 1)], kind)
    found = rows(warc.derivatives(source))
    assert len(found) == 4 and warc.derivatives(source.limit(0)).count() == 0
    about, text = (next(r for r in found if r["refers_to"] == "<urn:uuid:1>" and r["warc_type"] == t) for t in ("metadata", "conversion"))
    assert text["block"] == "T&C\nOne two\nthree"
    assert "source-header-x-own: yes\r\n" in about["block"] and about["source_digest"] == text["source_digest"] == warc.digest(page)
    for record in found:
        assert f"Content-Length: {len(record['block'].encode())}\r\n" in record["header"] and record["header"].endswith("\r\n\r\n")
        assert record["block_digest"] == warc.digest(record["block"].encode())


def test_encoded_responses_give_their_text():
    # Responses made up for this test.
    page = b"<p>One</p><p>two</p>"
    packed = gzip.compress(page)
    chunked = b"5;a=b\r\n" + packed[:5] + b"\r\n%X\r\n" % len(packed[5:]) + packed[5:] + b"\r\n0\r\n\r\n"
    for head, body in [
        ("Content-Encoding: gzip", packed), ("content-encoding: deflate", zlib.compress(page)), ("Content-Encoding: gzip", page),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15)), ("Transfer-Encoding: chunked", page),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked),
    ]:
        _, text = warc.derive("<urn:uuid:1>", None, None, f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body)
        assert text["block"] == "One\ntwo" and text["source_digest"] == warc.digest(body)


def test_only_shingles_shared_by_documents_of_like_size_are_indexed(spark):
    rule = shingle_join.Rule(size=3, percent=90)
    sets = spark.createDataFrame(
        [(1, 100, [7, 8, 9]), (2, 95, [5, 8]), (3, 50, [7, 5]), (4, 40, [9])], "doc long, n long, prefix array<long>"
    )
    found = shingle_join._index(sets, rule).select("doc", "token", "place", "own").collect()
    assert sorted(map(tuple, found)) == [(1, 8, 1, 2), (2, 8, 1, 1)]


def test_wanted_texts_are_picked_before_they_move(spark):
    hashes = [0, 1, 7, 8, 32767, 32768, 32769, -1, -(1 << 63), (1 << 63) - 3]
    docs = spark.createDataFrame([(h,) for h in hashes + [2, 9, 32770, 65536]], "text_hash long")
    found = shingle_join._likely(docs, docs.where(F.col("text_hash").isin(hashes)))
    assert sorted(r.text_hash for r in found.collect()) == sorted(hashes)


def test_fit_holds_the_vectors_of_one_language_at_a_time(spark):
    # Made-up languages, each of words of its own.
    texts = [(i, " ".join(f"{chr(97 + i % 12) * k}x{i}" for k in range(1, 9)), f"l{i % 12}") for i in range(480)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    tracemalloc.start()
    try:
        model = language.fit(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(model.languages) == {f"l{k}" for k in range(12)}
    assert peak < len(texts) * language.BUCKETS * 4


def test_lines_without_a_like_are_not_shuffled(spark):
    # Made-up lines of random letters, each with first words of its own.
    draw = random.Random(5)
    word = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    texts = [(i, f"{word(9)} {word(9)} {word(500)}\nthis line is the same in every {'odd' if i % 2 else 'even'} document of the table") for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        named = {file.getName(): file.length() for file in map(files.apply, range(files.size()))}
        return {name: n for name, n in named.items() if name.startswith("shuffle_")}

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = shuffled()
        found = line_templates.drop_recurring_lines(docs)
        size = sum(n for name, n in shuffled().items() if name not in before)
        assert found.where("n_dropped_lines = 1").count() == len(texts) - 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert size < 500_000
