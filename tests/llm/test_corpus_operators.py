"""Corpus operators against brute force, exact round trips and held-out labels, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saleshouse.llm import (
    boosted_trees, huffman, packing, pivot_search, pseudonyms, pu_toxicity, repeated_passages, rule_ledger, simhash, trie_bpe,
    words,
)
from saleshouse.llm.components import component_roots
from saleshouse.llm.fm_index import FmIndex
from saleshouse.llm.storage import shared_folder
from saleshouse.llm.words import library_encoder

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, n_words long, row int, found string"


def invented_texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages and odd cases."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abdeiklnorst") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = [some(rng.randint(12, 120)) for _ in range(40)], some(30)
    near = [b.replace(b.split()[3], "changed", 1) for b in base[:10]]
    inside = [f"{some(20)}\n{passage} {some(9)}." for _ in range(6)]
    odd = [None, "", "  ", "\n\n a  b\t c \n", "one", "two words", "don't <|endoftext|> stop", "日本語 😀 é", some(3000), "x" * 5000, "A a A a " * 40, "1 2 3\x1c4"]
    return [*base, *base[:5], *near, *inside, *odd]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids with gaps, one of them NULL and one row repeated; extra columns named like working ones."""
    rows = [(3 * i, t, i, None, "x") for i, t in enumerate(texts)] + [(None, "no id here", 0, 1, None), (0, texts[0], 0, None, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, *columns):
    return sorted(((r["doc_id"], *(r[c] for c in columns)) for r in frame.collect()), key=str)


def expected_ids(docs, file):
    tokenizer = Tokenizer.from_file(file)
    return [(r.doc_id, np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids, "<u4").tobytes()) for r in docs.collect()]


def test_trie_bpe_equals_the_library(docs, empty):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    want = [(i, ids, tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)) for i, ids in expected_ids(docs, BYTE_BPE)]
    found = trie_bpe.decode_documents(trie_bpe.encode_documents(docs, BYTE_BPE), BYTE_BPE)
    assert by_id(found, "token_ids", "decoded") == sorted(((i, bytearray(a), b) for i, a, b in want), key=str)
    assert trie_bpe.round_trip_digests(empty, BYTE_BPE).count() == 0


def test_token_files_give_back_all_ids(spark, docs, empty):
    folder = shared_folder(spark, "test-corpus")
    huffman.write_corpus(docs, WORD_BPE, 2, folder)
    rows = sorted(huffman.read_corpus(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    assert sorted(((r.doc_id, bytes(r.token_ids)) for r in rows), key=str) == sorted(((i, ids + b"\2\0\0\0") for i, ids in expected_ids(docs, WORD_BPE)), key=str)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    folder = shared_folder(spark, "test-corpus")
    huffman.write_corpus(empty, WORD_BPE, 2, folder)
    assert huffman.read_corpus(spark, folder).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**k for k in range(30)), 5, 5])
    lengths = huffman.code_lengths(counts)
    assert lengths.max() == huffman.LONGEST_CODE and lengths[0] == 0
    assert sum(2.0 ** -int(n) for n in lengths[1:]) == 1
    even = huffman.code_lengths(np.ones(8, int))
    assert set(even) == {3}


def test_packing_places_each_token_once_without_padding(docs, empty):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), BYTE_BPE, 0).collect()
    ids = {i: x + b"\0\0\0\0" for i, x in expected_ids(docs, BYTE_BPE)}
    for i, x in ids.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert i is None or b"".join(r.token_ids for r in own) == x
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(x.length for x in sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r)
    sizes = [sum(r.length for r in own) for own in sequences.values()]
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sizes)
    assert packing.pack_documents(empty, BYTE_BPE, 0).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = [(r.doc_id, brute_fingerprint(r.text)) for r in docs.collect()]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 3) for a in (f for _, f in rows)]
    least = {k: min((i for (i, _), own in zip(rows, label) if own == k and i is not None), default=None) for k in label}
    want = sorted(((i, f"{f:016x}", least[k]) for (i, f), k in zip(rows, label)), key=str)
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert simhash.near_duplicates(empty).count() == simhash.without_near_duplicates(empty).count() == 0


def test_components_of_long_paths_and_large_stars(spark):
    path = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(101, 400).selectExpr("id AS a", "100L AS b")
    roots = {r.node: r.root for r in component_roots(path.union(star)).collect()}
    assert roots == {**dict.fromkeys(range(1, 61), 0), **dict.fromkeys(range(101, 400), 100)}


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[50][1]) for i in range(30)]  # ties
    odd = [(500, None), (550, [None] + [1.0] * 7), (600, [float("nan")] * 8), (650, [float("inf")] * 8), (700, [0.5]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows} | {700: np.array([128] + [0] * 7)}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, pivot_search.top_products(frame).collect())) == sorted(want)
    assert pivot_search.top_products(frame.limit(0)).count() == 0


def test_quality_trees_learn_held_out_labels(spark, empty):
    """Made-up junk: every word of a bad text carries symbols."""
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.choice(["tree", "lake", "stone", "river"]) + ("***" if bad else "") for _ in range(rng.randint(5, 80)))
    docs = spark.createDataFrame([(i, text(i % 3 == 0)) for i in range(300)] + [(300, None), (None, "x")], "doc_id long, text string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id % 3 != 0) AS label")
    scores = {r.doc_id: r.score for r in boosted_trees.score(docs, boosted_trees.train(docs, labels)).collect()}
    assert len(scores) == 302 and all((scores[i] > 0.5) == (i % 3 != 0) for i in range(200, 300))
    assert {r.score for r in boosted_trees.score(docs, boosted_trees.train(docs, labels.limit(0))).collect()} == {0.5}
    assert boosted_trees.score(empty, boosted_trees.train(empty, labels)).count() == 0


def test_toxicity_learns_from_positives_and_unlabelled(spark, empty):
    """Made-up insults stand for toxic words."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    text = lambda bad: " ".join(rng.choices(words, k=40) + (rng.sample(["grumbol", "snarfle", "blixt"], 2) if bad else []))
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(2500)] + [(2500, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 2000").selectExpr("doc_id", "int(doc_id % 5 = 0) AS label")
    scores = {r.doc_id: r.score for r in pu_toxicity.score(docs, pu_toxicity.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(2000, 2500)]) > 0.97
    assert all(r.score < 0.01 for r in pu_toxicity.score(docs, pu_toxicity.train(docs, labels.limit(0))).collect())
    assert pu_toxicity.score(empty, pu_toxicity.train(empty, labels)).count() == 0


def test_toxic_words_are_counted_in_all_texts(spark):
    """A made-up insult in 20 of 600 toxic texts gets a weight though the sample holds few of them."""
    text = lambda i: f"w{i % 7} v{i % 11}" + (" grumbol" + " snarfle" * (i % 300 == 0) if i % 10 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(6000)], "doc_id long, text string")
    weights = pu_toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS label"), positive_rows=20, unlabelled_rows=100)
    assert {b"grumbol", b"snarfle"} <= weights.keys()


def assert_removed_as_by_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    order = lambda i: float("inf") if i is None else i
    first: dict[tuple, float] = {}
    for i, w in rows:
        for k in range(len(w) - 12):
            window = tuple(w[k : k + 13])
            first[window] = min(first.get(window, float("inf")), order(i))
    want = []
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < order(i) for j in range(13)}
        want.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone)))
    found = repeated_passages.without_repeated_passages(docs).withColumn("doc_id", F.col("rest.doc_id"))
    got = [(r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_repeated_passages_equal_brute_force(docs, empty):
    assert_removed_as_by_brute_force(docs)
    assert repeated_passages.deduplicated(docs).columns == docs.columns
    assert repeated_passages.deduplicated(empty).count() == 0


def test_windows_of_the_same_words_in_other_places_differ(spark):
    """Made-up mirrored sentences, and tables of two values."""
    rng = random.Random(6)
    texts = ["from A to B and from B to A by train on Monday", "from B to A and from A to B by train on Monday"]
    texts += [" ".join(rng.choices("01", k=60)) for _ in range(60)]
    assert_removed_as_by_brute_force(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    codes = [repeated_passages.cut([t]) for t in texts[:2]]
    assert codes[0].key.tolist() != codes[1].key.tolist()


def test_a_common_phrase_is_spread_over_all_shards(spark, docs, monkeypatch):
    """Made-up texts with one phrase among different words; some texts come twice."""
    monkeypatch.setattr(repeated_passages, "MANY_PIECES", 100)
    some = lambda i, side: " ".join(f"{side}{i}w{k}" for k in range(8))
    texts = [f"{some(i % 500, 'a')} all rights are reserved by the publisher {some(i % 500, 'b')}" for i in range(600)]
    common = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shape = common.selectExpr("named_struct('doc_id', doc_id) AS rest", "text", "doc_id AS `order`", "doc_id % 8 AS block")
    sizes = [r.n for r in repeated_passages._sharded_pieces(shape, 8).groupBy("shard").agg(F.sum(F.length("codes")).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
    assert_removed_as_by_brute_force(common)
    monkeypatch.setattr(repeated_passages, "MANY_PIECES", 2)
    assert_removed_as_by_brute_force(docs)


def test_fm_index_finds_every_place():
    text = np.random.default_rng(5).integers(1, 4, 500)
    text[::50] = 0
    index = FmIndex(text, 6)
    starts = np.array([s for s in range(490) if 0 not in text[s : s + 6]])
    for s, low, high in zip(starts, *index.search(text, starts, 6)):
        same = {int(k) for k in range(495) if (text[k : k + 6] == text[s : s + 6]).all()}
        found = index.order[low:high].tolist()
        assert set(found) == same or len(same) == 1 and s <= found[0] < s + 6  # a unique end settles the search


def test_rule_measurements_equal_a_plain_count(docs, empty):
    def plain(text):
        raw = (text or "").encode()
        w = raw.split()
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        again = {i + j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(5)} if len(w) < 400 else None
        lines = [x for x in raw.split(b"\n") if x.split()]
        return len(w), sum(len(x.decode()) for x in w), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), again and len(again) or 0

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = rule_ledger.verdicts(docs)
    assert by_id(rows, *columns) == sorted(((r.doc_id, *plain(r.text)) for r in docs.collect()), key=str)
    few = rows.where("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    assert few.where("NOT base_failed OR kept").count() == 0 and rows.where("base_failed").count() == few.count()
    kept = rule_ledger.kept_documents(docs)
    assert kept.columns == docs.columns and kept.count() == rows.where("kept").count()
    ablated = {r.rule: r for r in rule_ledger.ablations(rows, "v1").collect()}
    assert ablated["few_words"].n_failed == rows.where("n_words < 10").count() >= ablated["few_words"].n_only_this
    assert rule_ledger.verdicts(empty).count() == 0


def test_repeated_lines_count_by_their_words(spark):
    """Made-up texts: a short line that opens and closes a text is no reason to drop it, a copied body is."""
    body = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(3)]
    texts = [f"The End\n{body[0]}\nThe End", "\n".join([*body, *body])]
    rows = rule_ledger.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    bit = rule_ledger.rule_mask(("repeated_lines",))
    assert [(r.n_dup_line_words, r.failed_rules & bit) for r in rows.orderBy("doc_id").collect()] == [(2, 0), (180, bit)]


def test_long_texts_are_not_short_of_distinct_words(spark):
    """Made-up texts of 200,000 words: a vocabulary of 12,000 is few for the whole, not for each stretch; 40 words are few."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(n)], k=200_000)) for n in (12_000, 40)]
    rows = rule_ledger.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    bit = rule_ledger.rule_mask(("few_distinct_words",))
    found = rows.orderBy("doc_id").collect()
    assert [r.failed_rules & bit for r in found] == [0, bit] and found[0].n_distinct_words == 12_000


def test_pseudonyms_keep_formats_and_links(spark, docs, empty):
    """Made-up personal data."""
    card, other = "4111 1111 1111 1111", "4111111111111112"
    text = f"Ann.9@mail.example.com, +1 (716) 555-8176 paid {card} on 2024-02-29 from 10.0.0.1; {other} and 1.2.3.400 stay."
    rows = [(1, text, 0, 0, ""), (2, f"again {card}!", 0, 0, ""), (3, None, 0, 0, ""), (4, "plain  text\n", 0, 0, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymised(frame, "key").collect()}
    assert not any(x in out[1] for x in ("Ann.9", "555-8176", card, "2024-02-29", "10.0.0.1"))
    assert other in out[1] and "1.2.3.400 stay." in out[1] and out[3] is None and out[4] == "plain  text\n"
    new = out[2].removeprefix("again ").removesuffix("!")
    assert new in out[1] and len(new) == len(card)
    digits = [int(c) for c in new if c.isdigit()][::-1]
    assert sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("a"))
    both = numbers.withColumn("b", pseudonyms.permuted_digits(F.col("a"), "k")).withColumn("c", pseudonyms.permuted_digits(F.col("b"), "k", inverse=True))
    assert both.where("a = c").count() == both.select("b").distinct().count() == 1000
    assert pseudonyms.pseudonymised(docs, "key").columns == docs.columns
    assert pseudonyms.pseudonymised(empty, "key").count() == 0


def test_pseudonyms_replace_every_written_form(spark):
    """Made-up personal data, one value a row, and numbers that fail the rules of their kind."""
    personal = [
        "123-45-6789", "123 45 6789", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034",
        "555 123 4567", "5551234567", "(555) 123-4567", "+1 555 123 4567", "+44 20 7946 0958", "+442079460958", "+45 32 12 34 56", "3782 822463 10005", "3782-822463-10005",
        "12/03/1985", "12.03.1985", "12-03-1985", "1985/03/12", "1985-03-12", "12/25/1985", "25/12/1985", "1/5/1985", "12/03/85",
        "March 12, 1985", "12 March 1985", "3rd of March 1985", "Sept. 12, 1985", "12. März 1985", "12 de marzo de 1985", "12 août 1985",
    ]
    others = ["666-45-6789", "123-00-6789", "DE88 3704 0044 0532 0130 00", "31/02/1985", "45/13/1985", "3782 822463 10006", "1700000000", "version 1.2.10", "May 45, 1985"]
    frame = spark.createDataFrame([(i, f"on {x} PAID") for i, x in enumerate(personal + others)], "doc_id long, text string")
    out = {r.doc_id: r.text.removeprefix("on ").removesuffix(" PAID") for r in pseudonyms.pseudonymised(frame, "key").collect()}
    new = {x: out[i] for i, x in enumerate(personal + others)}
    assert [x for x in personal if new[x] == x] == [] and [x for x in others if new[x] != x] == []
    plain = lambda x: "".join(c for c in new[x] if c.isalnum())
    for same in (personal[:2], personal[2:4], personal[6:9], personal[10:12], personal[13:15]):
        assert len({plain(x) for x in same}) == 1
    assert plain("+1 555 123 4567") == "1" + plain("5551234567") and new["+44 20 7946 0958"].startswith("+44 ")
    for iban in map(plain, personal[2:6]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    year, month, day = new["1985-03-12"].split("-")
    assert new["1985/03/12"] == f"{year}/{month}/{day}" and sorted(new["12.03.1985"].split(".")) == sorted((year, month, day))
    assert len(new["12/03/85"]) == 8 and new["March 12, 1985"].endswith(f" {int(day)}, {year}")


def test_digests_match_plain_python(docs):
    row = trie_bpe.round_trip_digests(docs.where("doc_id = 3"), BYTE_BPE).first()
    ids = dict(expected_ids(docs, BYTE_BPE))[3]
    assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
    assert zlib.crc32(ids) == docs.sparkSession.createDataFrame([(bytearray(ids),)], "x binary").select(F.crc32("x")).first()[0]


def test_word_encoder_equals_the_library_after_every_letter():
    letters = [c for c in map(chr, range(33, 0x3100)) if c.isalnum()]
    texts = [f"a{c}{mark} b {c}{mark}" for c in letters for mark in ".,"]
    for path in (WORD_BPE, BYTE_BPE):
        tokenizer = Tokenizer.from_file(path)
        want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in library_encoder(path).encode(texts)] == want


def test_accented_words_are_encoded_together_like_the_library(monkeypatch):
    together = []
    joined = words._encode_joined
    monkeypatch.setattr(words, "_encode_joined", lambda *a: together.extend(a[3]) or joined(*a))
    letters = [c for c in map(chr, range(0xC0, 0x100)) if c.isalpha()]
    made_up = [f"{a}x{b}" for a in letters for b in letters]  # no real words
    for path in (BYTE_BPE, WORD_BPE):
        library_encoder.cache_clear()
        together.clear()
        text = "a " + " ".join(made_up)
        want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(library_encoder(path).encode([text])[0], "<u4").tolist() == want
        assert {" " + w for w in made_up} <= set(together)


def test_pseudonyms_survive_endless_addresses_and_clashing_names(spark):
    # A made-up mail address of very many parts.
    long_mail = "write to someone@" + ".".join(["part"] * 100_000) + " now"
    docs = spark.createDataFrame([(1, long_mail, "kept")], "doc_id long, text string, Found string")
    (row,) = pseudonyms.pseudonymised(docs, "key").collect()
    assert row["Found"] == "kept" and row["text"].startswith("write to ") and "someone" not in row["text"]


def test_texts_of_some_ids_are_found_before_the_join(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)] + [(None, "no id"), (7, "again")], "doc_id long, text string")
    ids = spark.createDataFrame([(7,), (7,), (499,), (1000,), (None,)], "doc_id long")
    assert sorted(r["text"] for r in pu_toxicity.of_documents(docs, ids).collect()) == ["again", "text 499", "text 7"]
