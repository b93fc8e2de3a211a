"""Operators on documents against brute force, on small rows with nulls, repeats, ties and clashing column names."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from adfunnel.llm import decontaminate, graph, language, packing, repeated_passages, scoring, simhash

VOCABULARY = [a + b for a in "bcdfgklm" for b in ("a", "eno", "irt", "ost")]


def prose(seed, n):
    """Random words, invented for the tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(links, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def fingerprint(text, n=3):
    words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("shingle", [1, 3])
def test_long_texts_are_read_in_pieces(shingle):
    texts = [prose(1, 300), None, "", "É é " * 40 + "\n " * 50, "x" * 90 + " y z " + "w" * 70, "two words", prose(2, 5), "q" * 200, " " * 90]
    whole = simhash.fingerprint_texts(pa.array(texts), shingle)
    assert whole.tolist() == [int(np.uint64(fingerprint(t, shingle)).astype(np.int64)) for t in texts]
    for size in (7, 40, 64):
        assert simhash.fingerprint_texts(pa.array(texts), shingle, max_bytes=size).tolist() == whole.tolist()


def test_near_duplicates_match_all_pairs(docs):
    base = prose(1, 300).split()
    near = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(0, 60, 3)]
    texts = [None, "", "One", "one  ", "two words", *near, *near[:3], *[prose(s, 40) for s in range(20)]]
    rows = [(i * 7, t) for i, t in enumerate(texts)]
    prints = {i: fingerprint(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = components(links, prints)
    got = simhash.near_duplicates(docs(*rows)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(docs().limit(0)).count() == 0


@pytest.mark.parametrize("max_bits,groups", [(3, 2), (3, 3), (5, 2), (0, 1)])
def test_pigeonhole_search_misses_no_pair(spark, max_bits, groups):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(40) | (rng.getrandbits(1) * 0xFFFFFF << 40) for _ in range(40)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 7)}
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(sorted(values))]
    links = simhash.similar_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), max_bits, groups).collect()
    expected = {(a, b) for (a, x), (b, y) in combinations(rows, 2) if ((x ^ y) % (1 << 64)).bit_count() <= max_bits}
    assert {(min(r), max(r)) for r in links} == expected


def test_probes_are_not_broadcast(spark):
    prints = spark.range(1000).select("id", F.xxhash64("id").alias("fingerprint"))
    assert "BroadcastExchange" not in simhash.similar_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()


def test_groups_are_found_without_broadcasts(docs, monkeypatch):
    plans = []

    class Planned(graph.Stage):
        def __init__(self, df, label):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().__init__(df, label)

    monkeypatch.setattr(graph, "Stage", Planned)
    monkeypatch.setattr(simhash, "Stage", Planned)
    found = simhash.near_duplicates(docs((1, "a b c d"), (2, "a b c d"), (3, "e f g h")))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert not [p for p in [*plans, found._jdf.queryExecution().executedPlan().toString()] if "BroadcastExchange" in p]


def test_thresholds_follow_the_estimated_cost():
    assert simhash.allocate(np.array([[0, 1, 50, 90.], [0, 5, 6, 90.]]), 1) == [0, 1]
    assert simhash.allocate(np.array([[0, 900, 900, 900.], [0, 5, 6, 7.]]), 1) == [-1, 2]


def repeats(rows, window):
    first = {}
    for i, t in sorted(rows):
        w = split(t)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    for i, t in rows:
        w = split(t)
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        yield i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


@pytest.mark.parametrize("window", [13, 4])
def test_repeated_passages_match_brute_force(docs, window):
    shared = prose(5, 30)
    texts = [None, "", " \n ", prose(1, 50), prose(2, 20) + " " + shared, shared + "\n\n" + prose(3, 9), shared, shared[:60],
             "a " * 40, "a " * 12, prose(1, 50), prose(4, 3) + " " + " ".join(shared.split()[:13]) + " end", "x" * 5000]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    source = docs(*rows).withColumn("n_words", F.lit("clash"))
    got = repeated_passages.remove_repeated_passages(source, window, layout=False).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.text) for r in got} == set(repeats(rows, window))
    kept = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(source, window).collect()}
    given = dict(rows)
    for i, _, gone, text in repeats(rows, window):
        assert " ".join(split(kept[i].text)) == text and kept[i].note == "x"
        assert gone or kept[i].text == (given[i] or "")
    assert repeated_passages.remove_repeated_passages(docs().limit(0)).count() == 0


def test_benchmark_passages_with_replaced_words(spark, docs):
    item = prose(8, 30).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))],
                                      "item_id long, text string")
    rows = docs((1, prose(9, 40) + " " + " ".join(item).upper() + " " + prose(10, 5)), (2, " ".join(changed)), (3, " ".join(item[5:19])),
                (4, " ".join(item[:8])), (5, None), (6, ""), (7, prose(11, 3000)))
    found = decontaminate.benchmark_overlaps(rows, benchmark).distinct().collect()
    assert {(r.doc_id, r.item_id, r.doc_start, r.item_start, r.n_matched) for r in found} == {
        (1, 1, 40, 0, 30), (2, 1, 1, 1, 24), (3, 1, 0, 5, 14)}
    assert {r.doc_id for r in decontaminate.without_benchmark(rows, benchmark).collect()} == {4, 5, 6, 7}
    small = decontaminate.benchmark_overlaps(rows, benchmark, max_index_words=10).select("doc_id").distinct()
    assert small.count() == 3  # the same from a benchmark that takes several blocks
    assert decontaminate.benchmark_overlaps(rows, benchmark.limit(0)).count() == 0


def test_repetitive_texts_are_compared_at_the_ends_of_the_repetition():
    import time

    index = decontaminate.SeedIndex([1, 2, 3], ["0 " * 100, "a b " * 40 + "then comes the end of it all and so on", "what came before it " + "x " * 30])
    texts = ["0 " * 30_000, "a b " * 9000 + "then comes the end of it all and so on", "what came before it " + "x " * 9000, "y " * 9000]
    start = time.process_time()
    found = index.overlaps(pa.array(texts), 12)
    assert time.process_time() - start < 1
    assert {(doc, item) for doc, item, *_ in found} == {(0, 0), (1, 1), (2, 2)} and len(found) < 50
    assert max(f[4] for f in found if f[0] == 1) == 90 and max(f[4] for f in found if f[0] == 2) == 34


def test_any_two_replaced_words_leave_a_seed():
    for gone in combinations(range(13), 2):
        assert any(not {at + k for k in mask} & set(gone) for mask in decontaminate.MASKS for at in range(13 - mask[-1]))


@pytest.mark.parametrize("size", [13, 15, 16, 20])
def test_short_quotes_are_found_with_any_two_words_replaced(size):
    item = [f"w{k}" for k in range(size)]
    texts = [" ".join(["before", *("other" if k in gone else w for k, w in enumerate(item)), "after"]) for gone in combinations(range(size), 2)]
    found = decontaminate.SeedIndex([1], [" ".join(item)]).overlaps(pa.array([*texts, " ".join(item[:11])]), min_words=12)
    assert [doc for doc, *_ in found] == list(range(len(texts)))
    assert all(matched >= 11 and 4 * matched >= 3 * n for *_, n, matched in found)


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "éèêçà"}
    rng = random.Random(3)
    write = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))
    rows = [(i, write(alphabets[lang], rng.randint(3, 200)), lang) for i in range(240) for lang in [rng.choice(sorted(alphabets))]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 -- 3", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    net = language.fit_language_model(docs.where("doc_id % 4 > 0"))
    got = language.identify_languages(docs.where("doc_id % 4 = 0 or doc_id >= 900"), net).collect()
    assert sum(r.lang == r.lang_pred for r in got if r.doc_id < 900) >= 0.97 * 60
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_documents_without_language_labels_are_kept(spark):
    rows = [(1, "plain words", None), (2, "12 -- 3", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.readable(spark, docs, "").collect()} == {1, 4}


def test_rare_languages_are_learned_beside_many_texts_and_copies(spark):
    many = spark.range(6000).selectExpr("concat('abc bca ', id) as text", "'aa' as lang")
    copies = spark.range(3000).selectExpr("'fgh ghf hfg' as text", "'bb' as lang")
    rare = spark.createDataFrame([("xyz zyx yxz", "cc"), ("klm mlk lkm", "bb")], "text string, lang string")
    docs = many.union(copies).union(rare)
    drawn = language.sample_texts(docs, F.array("text"), 20, "text", "lang")
    assert [label for label, _ in drawn] == ["aa"] * 20 + ["bb"] * 2 + ["cc"]
    assert len({text for _, (text,) in drawn}) == 23
    assert language.fit_language_model(docs, label_texts=20).labels == ["aa", "bb", "cc"]


def test_scores_beat_word_counts_on_held_out_texts(docs):
    lines = [prose(s, 12) for s in range(30)]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(lines, k=20))) for i in range(150)] + [(200, None), (210, ""), (201, "never seen Words")]
    got = {r.doc_id: r for r in scoring.score_texts(docs(*rows), F.col("doc_id") % 10 > 0).collect()}
    counts = {}
    for i, t in rows:
        for w in [*split((t or "").lower()), None] if i % 10 else []:
            counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for i, t in rows:
        words = [*split((t or "").lower()), None]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base, abs=1e-5)
    held = [r for r in got.values() if r.doc_id % 10 == 0 and r.doc_id < 200]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert scoring.score_texts(docs(*rows), F.lit(False)).where("n_known = 0").count() == len(rows)


def test_number_of_tables_follows_its_distribution():
    weights, rng = scoring.stirling(0.5), np.random.default_rng(1)
    drawn = scoring.seat(np.full(40_000, 3), np.full(40_000, 2.0), 0.5, weights, rng)
    # Three customers: one table weighs (1 - d)(2 - d), two weigh 3 (1 - d) times 2, three weigh 4.
    expected = np.array([0.75, 1.5 * 2, 4.0])
    assert np.bincount(drawn)[1:] / 40_000 == pytest.approx(expected / expected.sum(), abs=0.01)
    many = scoring.seat(np.array([0, 1, 10_000]), np.full(3, 2.0), 0.5, weights, rng)
    assert many[:2].tolist() == [0, 1] and 1 <= many[2] <= 10_000


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(4)
    rows = [(i, 0, 0, rng.choice([1, 100, 30, 45, 61, 77]), i) for i in range(400)]
    pieces = spark.createDataFrame(rows, "id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack_pieces(pieces, capacity=100, shard_items=150).collect()
    assert sorted((r.id, r.length) for r in got) == [(r[0], r[3]) for r in rows]
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 100
    one_by_one = packing.best_fit([r[3] for r in rows], list(range(400)), [], 100)
    assert len(sequences) <= len(one_by_one)
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_crossover_keeps_every_item_once():
    rng = random.Random(5)
    sizes = [rng.randint(1, 100) for _ in range(200)]
    a, b = (packing.best_fit(sizes, rng.sample(range(200), 200), [], 100) for _ in range(2))
    for _ in range(20):
        a = packing.crossover(sizes, a, b, 100, rng)
        assert sorted(i for x in a for i in x) == list(range(200))
        assert all(sum(sizes[i] for i in x) <= 100 for x in a)


def test_pieces_of_null_empty_and_long_documents(docs):
    import os
    from zlib import crc32

    import numpy as np
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "one two", "word " * 2500, " <|endoftext|>x", "é\n" * 9, "one two"]
    packed = packing.pack_documents(docs(*enumerate(texts)), packing.default_tokenizer()).collect()
    expected = []
    for doc, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 1024 + 1
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        expected += [(doc, n, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(tuple(r)[:5] for r in packed) == expected
    for sequence in {r.sequence_id for r in packed}:
        members = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert [a for a, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))] and sum(n for _, n in members) <= 1024
    assert packing.pack_documents(docs(), packing.default_tokenizer()).count() == 0
