"""Periodic runs, token counts and token alignment against plain models, on small tables and on rows made up here."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dayload.llm import periodic_runs, queries, textbytes, token_alignment, token_counts
from dayload.llm.byte_pairs import fast_encoding, load_tokenizer, token_bytes


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words, rule=periodic_runs.Rule()):
    """Start, length and smallest period of every run, by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(rule.min_words, rule.min_repeats * period):
                found.setdefault((start, length), period)
            i = max(i, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("candidates", [1 << 16, 200])
def test_runs_of_random_words(monkeypatch, candidates):
    monkeypatch.setattr(periodic_runs, "CANDIDATES", candidates)
    draw = random.Random(7)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(1, 10)):
            words = [draw.randint(1, draw.choice([1, 2, 3, 60])) for _ in range(draw.randint(0, 160))]
            for _ in range(draw.randint(0, 3) if words else 0):
                start, period = draw.randrange(len(words)), draw.randint(1, 12)
                for i in range(start + period, min(len(words), start + draw.randint(10, 90))):
                    words[i] = words[i - period]
            texts.append(words)
        names = textbytes.mix(np.array([w for words in texts for w in words], np.uint64))
        found = periodic_runs.find_runs(names, np.cumsum([0] + [len(words) for words in texts]))
        assert found.tolist() == [[i, *run] for i, words in enumerate(texts) for run in plain_runs(words)]


def test_periodic_text(table, spark):
    # Repetitions made up for this test, also one that overlaps another and one of a single word.
    made = [(101, "x " + "a b c " * 30 + "y " + "c d " * 12, 0), (102, "z\t" * 40, 0), (103, "a b c d e f g h " * 4 + "a b c d a b c d " * 5, 0)]
    docs = table.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id bigint, text string, n int").drop("n"))
    expected = []
    for doc, text in docs.collect():
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = plain_runs(words) if len(words) < 20_000 else [(0, 30_000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((
            doc, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in dropped)),
        ))
    found = [tuple(row) for row in queries.periodic_text(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.tokenizer_file("byte_bpe_50k.json"))


#: Parts of texts that tokenizers treat in their own ways.
PARTS = [" ", "  ", "\n", "\t", " ", "\u0085", "a", "B", "é", "1", "22", "'", "'re", "'s", ".", "<|endoftext|>", "<|", "日本", "🙂", "word", "\r\n", "​"]


def test_chunks_give_the_tokens_of_the_whole_text(tokenizer):
    draw, fast = random.Random(1), fast_encoding(tokenizer)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 300))) for _ in range(400)]
    for text in [*texts, "x" * 3000, " " * 3000, "", "ab " * 2000]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert fast.encode(text, allowed_special="all") == expected
        assert token_counts.count_in_chunks(tokenizer, text, chunk=40, overlap=5) == len(expected)


def test_other_tokenizers_have_no_fast_encoding():
    with pytest.raises(ValueError):
        fast_encoding(load_tokenizer(queries.tokenizer_file("word_bpe_49k.json")))


@pytest.mark.parametrize("huge", [1 << 16, 500])
def test_token_counts(table, tokenizer, monkeypatch, huge):
    monkeypatch.setattr(token_counts, "HUGE_CHARS", huge)
    found = token_counts.count_tokens(table, queries.tokenizer_file("byte_bpe_50k.json"), limit=1024)
    expected = []
    for doc, text in table.select("doc_id", "text").collect():
        n = len(tokenizer.encode(text or "").ids)
        expected.append((doc, len((text or "").encode()), n, n > 1024))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("block_chars", [1 << 21, 3000])
def test_token_alignment(table, tokenizer, monkeypatch, block_chars):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block_chars)
    model = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    names = {i: data for data, i in token_bytes(tokenizer).items()}
    tokenizer.encode_special_tokens = True
    holders, docs = Counter(), []
    for doc, text in table.select("doc_id", "text").collect():
        a = [(i, names[i]) for i in tokenizer.encode(" " + text).ids] if text else []
        b = [(i, bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
             for i in (model.encode(text) if text else []) for p in [model.id_to_piece(i)]]
        if any(b"".join(part for _, part in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        ends = [np.cumsum([len(part) for _, part in side]).tolist() for side in (a, b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in shared]
        for k, side in enumerate((a, b)):
            for (i, _), place in zip(side, np.searchsorted(shared, ends[k]).tolist()):
                groups[place][k].append(i)
        links = [(x, y) for left, right in groups for x in left for y in right]
        holders.update(set(links))
        text_groups = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        docs.append((doc, len(a), len(b), len(groups), links, sha(text_groups) if a else ""))
    tokenizer.encode_special_tokens = False
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    expected = [(doc, n_a, n_b, n_groups, len(links), sum(holders[l] == most[l[0]] for l in links), sum(holders[l] for l in links), digest)
                for doc, n_a, n_b, n_groups, links, digest in docs]
    files = token_alignment.Files(queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model"))
    found = token_alignment.align_tokens(table, files, describe=queries._digest)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_aligned_rows_do_not_grow_with_their_block(documents):
    files = token_alignment.Files(queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model"))
    rows = token_alignment.aligned_documents(documents.withColumnRenamed("doc_id", "id"), files).collect()
    assert sorted(r.id for r in rows) == sorted(r.doc_id for r in documents.collect())
    for block in {r.block for r in rows}:
        own = sorted((r for r in rows if r.block == block), key=lambda r: r.start)
        pairs = [pair for r in own for pair in r.pairs]
        assert len(set(pairs)) == len(pairs) == 1 + max(place for r in own for place in r.places)
        assert max(len(r.pairs) for r in own) <= len(pairs) / len(own) + 1
