"""The document operators against plain versions, on small tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from termstats.llm import bpe, byte_repeats, decontamination, lattice, quality, recompression, secrets, similar, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, toxicity string, row string, key string, version string"


def table(spark, texts):
    """Documents with a null id, a repeated row and columns whose names the operators use themselves."""
    rows = [(i if i != 3 else None, text, "x", "y", "z", "w") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage = " ".join(rng.choices("alpha beta gamma delta é ß".split(), k=60))
    texts = [" ".join(rng.choices("one two three four five six".split(), k=rng.randint(0, 90))) for _ in range(30)]
    texts[4:8] = [f"{texts[i]} {passage} {texts[i + 9]}" for i in range(4)]
    return [*texts, None, "", " \n\t", "a " * 80, "b " * 3000, passage, passage.upper(), "word"]


def places(rows, size):
    """How often each run of ``size`` items starts anywhere."""
    return collections.Counter(tuple(r[i : i + size]) for r in rows for i in range(len(r) - size + 1))


def kept(row, counts, size):
    gone = {j for i in range(len(row) - size + 1) if counts[tuple(row[i : i + size])] > 1 for j in range(i, i + size)}
    return [x for i, x in enumerate(row) if i not in gone]


def test_word_passages(spark, texts):
    docs = table(spark, texts)
    rows = [WORDS.findall(r.text or "") for r in docs.collect()]
    counts = places(rows, 35)
    expected = sorted((len(r), " ".join(kept(r, counts, 35))) for r in rows)
    assert sorted((r.n_words, r.kept) for r in recompression.remove_repeats(docs, 35).collect()) == expected


def test_byte_strings(spark, texts):
    docs = table(spark, texts)
    rows = [(r.text or "").encode() for r in docs.collect()]
    counts = places(rows, 100)
    expected = sorted((len(r), bytes(kept(r, counts, 100))) for r in rows)
    assert sorted((r.n_bytes, bytes(r.kept)) for r in byte_repeats.remove_repeats(docs, 100).collect()) == expected


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups(spark, texts, words, percent):
    near = [f"{texts[5]} tail{i}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate([*texts, *near])), "doc_id long, text string")
    sets = {}
    for doc, text in docs.collect():
        w = WORDS.findall((text or "").lower())
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = similar.similar_groups(docs, similar.Likeness(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}


def test_one_of_each_group_stays(spark, texts):
    docs = table(spark, texts)
    left = similar.first_of_groups(docs)
    assert left.columns == docs.columns
    only_passage = [r for r in left.collect() if (r.text or '').strip() and set(r.text.lower().split()) <= set("alpha beta gamma delta é ß".split())]
    assert len(only_passage) == 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_tokens_match_the_library(spark, texts):
    import tiktoken

    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.load_ranks(os.path.join(folder, bpe.VOCABULARY))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["'", "'s", "'ll", " ", "  ", "\n", "a", "S", "12", "½", "漢", "😀", "!", "\xa0", "<|endoftext|>"]
    docs = table(spark, [*texts, *("".join(rng.choices(parts, k=9)) for _ in range(500))])
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_quality_counts_and_ablations(spark, texts):
    docs = table(spark, [*texts, "x $ y\nx $ y\nz"])
    entries = quality.ledger(docs)
    rows = [r.text or "" for r in docs.collect()]
    assert sorted(r.n_words for r in entries.collect()) == sorted(len(WORDS.findall(t)) for t in rows)
    assert entries.agg({"n_dup_lines": "sum"}).first()[0] == 2
    by_rule = {r.rule: (r.failed, r.only) for r in quality.ablations(entries, "base-1").collect()}
    short = {r.failures & 1 for r in entries.collect() if r.n_words < 20}
    assert short == {1} and by_rule["too_few_words"][0] == sum(len(WORDS.findall(t)) < 20 for t in rows)


def test_benchmark_passages_with_edits(spark, texts):
    rng = random.Random(8)
    items = ["".join(rng.choices("abcdefghij ", k=rng.randint(60, 200))) for _ in range(20)]
    leaks = []
    for item in items:
        for _ in range(len(item) * 5 // 100):
            i = rng.randrange(len(item))
            item = item[:i] + rng.choice(["", "Z", item[i] + "q"]) + item[i + 1 :]
        leaks.append(f"{texts[0]} {item.upper()} {texts[1]}")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (100, "tiny")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate([*leaks, *texts])), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(20)}


def test_benchmark_passages_in_capitals(spark):
    item = "où l'été à la forêt près de l'école était très âpre, là-bas ça gèle déjà, ß ŉ ǰ и снег идёт"
    docs = spark.createDataFrame([(1, f"ŉŉ {item.upper()} fin"), (2, item)], "doc_id long, text string")
    (found, same) = sorted(decontamination.find_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect())
    assert (found.edits, same.edits) == (0, 0)
    assert docs.first().text.encode()[found.start : found.end].decode() == item.upper()


def test_toxicity_generalises(spark):
    # Made-up insults with varying endings; the held-out ones were never seen.
    rng = random.Random(3)
    plain = "der die das und mit von ein haus baum weg see".split()
    text = lambda n, bad: " ".join(rng.choices(plain, k=n) + [f"zorx{rng.choice('abcdefgh')}{rng.choice('klmnop')}" for _ in range(bad)])
    rows = [(i, text(30, 3 * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 200"))
    scored = toxicity.score(docs.where("doc_id >= 200"), model).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) >= 97
    unlabelled = toxicity.train(docs, docs.where("false"))
    assert all(r.toxicity < 1e-6 for r in toxicity.score(docs, unlabelled).collect())


def test_lattice_counts_every_split():
    import numpy as np
    import pyarrow as pa

    from termstats.llm.arrays import BYTE_CODES, Hasher, chunks

    pieces = lattice.Pieces.of({p: i for i, p in enumerate([b"a", b"b", b"ab", b"ba", b"aba"])})
    weight = dict(zip(pieces.codes.tolist(), np.exp(pieces.weights)))
    words = [b"abab", b"a", b"bbaaba"]
    texts = next(chunks(pa.array(words, pa.binary()).cast(pa.string())))
    code = lambda p: Hasher(BYTE_CODES[np.frombuffer(p, np.uint8)]).of(np.array([0]), np.array([len(p)]))[0]

    def total(word):
        return 1.0 if not word else sum(weight.get(int(code(word[:k])), 0) * total(word[k:]) for k in range(1, len(word) + 1))

    expected = [np.log(total(w)) + pieces.weights[-1] for w in words]
    assert np.allclose(lattice.Lattice(texts, pieces).scores(), expected)


def test_secrets_by_pattern_and_by_letters(spark):
    # All values are made up for the test.
    rng = random.Random(9)
    letters = "ABCDEFGHJKMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789"
    value = lambda: "".join(rng.choices(letters, k=32))
    known = [f"é token = '{value()}' and internationalisation-of-something" for _ in range(60)]
    docs = table(spark, [*known, f"plain {value()} text", "secret=token:abcdefgh", None, ""])
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert [(s.start, secrets.KINDS[s.kind]) for s in found[0]] == [(2, "assign")]
    assert [(s.start, s.end, secrets.KINDS[s.kind]) for s in found[60]] == [(6, 38, "random")]
    assert found[61] == [] and found[62] == [] and found[63] == []


def test_secrets_in_other_alphabets_than_the_assigned_ones(spark):
    # All values are made up for the test.
    rng = random.Random(3)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    known = [f"token = {''.join(rng.choices(digits + 'abcdef', k=32))} for internationalisation-of-something" for _ in range(60)]
    free = ["".join(rng.choices(a, k=40)) for a in (lower + upper + digits + "+/", lower + upper + digits, lower + digits, upper + digits) for _ in range(25)]
    plain = ["home/someone/projects/website/styles", "number_of_open_connections", "=" * 40, "news/2020/11/05/weather-report"]
    docs = spark.createDataFrame(list(enumerate([*free, *plain, *known])), "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).collect() if any(secrets.KINDS[s.kind] == "random" for s in r.spans)}
    assert len(found & set(range(100))) >= 98 and not found - set(range(100))


def test_toxicity_from_few_labels(spark):
    # Made-up words; one toxic text keeps repeating a word that says nothing about toxicity.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["ta", "ro", "mi", "sel", "kun", "pa", "dor", "ve"], k=rng.randint(1, 4)))
    text = lambda i: " ".join([word() for _ in range(60)] + ["zorxig", "blaqq"] * (i % 6 == 0) + ["selkun"] * (300 * (i == 60)))
    rows = [(i, text(i), int(i % 6 == 0)) for i in range(360)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 120"))
    scored = toxicity.score(docs.where("doc_id >= 120"), model).collect()
    assert sum(r.toxicity >= 0.5 for r in scored if not r.toxic) <= 4
    assert sum(r.toxicity >= 0.5 for r in scored if r.toxic) >= 36


def test_scores_against_plain_counts(spark, texts):
    import math

    ranks = {bytes([i]): i for i in range(256)} | {b"th": 256, b"one": 257}
    docs = table(spark, texts)
    odd = F.coalesce(F.col("doc_id"), F.lit(0)) % 2 == 1
    rows = [(r.doc_id, re.findall(WORDS, "".join(c.lower() if c.isascii() else c for c in r.text or "")) + [None]) for r in docs.collect()]
    seen = collections.Counter(w for i, words in rows if (i or 0) % 2 for w in words)
    total = sum(seen.values())
    base = lambda w: math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1)))
    key = lambda r: (r[0] is None, r)
    expected = sorted(((i, len(w), sum(seen[x] > 0 for x in w), total, round(sum(map(base, w)), 6)) for i, w in rows), key=key)
    found = lattice.score(docs, odd, ranks).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found), key=key) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_scores_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "x" * 30_000 + " a"), (2, None)], "doc_id long, text string")
    found = lattice.score(docs, F.lit(False), {bytes([i]): i for i in range(256)}).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert lattice.score(docs.limit(0), F.lit(True), {b"a": 0}).count() == 0
