"""Corpus operators on small rows, against brute force, exact round trips or held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

import math
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.llm import lines
from basketeer.operators.components import connected_components
from basketeer.llm.forest import link_embeddings
from basketeer.llm.lattice import PieceLattice, fit_corpus_model, score_documents
from basketeer.llm.lines import without_repeated_lines
from basketeer.llm.packing import pack_pieces, plan_sequences, token_pieces
from basketeer.llm.pieces import MARKER, Vocabulary
from basketeer.llm.quality import fit_quality, quality_score
from basketeer.llm.sentencepieces import UnigramEncoder, encode_documents
from basketeer.llm.simhash import BKTree, fingerprint, one_of_each_group, simhash_components
from basketeer.llm.toxicity import fit_toxicity, toxicity_score
from basketeer.llm.warc import LoserTree, archive_history, merge_runs, read_archives, write_archives
from basketeer.llm.weighted import ConsistentSampler, edit_robustness, likeness

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("ta", "so", "vi", "de", "zu", "ha")]
# columns whose names are also used inside the operators
CLASHING = "doc_id long, text string, length int, key string, id string, score string, lines string"


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(texts), schema).repartition(2)


def odd_docs(spark):
    """Null id and text, empty and white texts, repeated rows, one very long text and clashing columns."""
    rows = [(1, prose(1)), (2, None), (3, ""), (4, " \n\t"), (5, prose(1)), (5, prose(1)), (None, prose(2)),
            (None, None), (6, prose(3, 30_000)), (7, "x" * 50_000), (8, "é 漢字 🙂 ▁ \0 \x85")]
    return docs(spark, [(*r, 1, "k", "i", "s", "l") for r in rows], CLASHING)


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def brute_components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    frame = spark.createDataFrame([*links, (None, 1)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)}


# --- packing

@pytest.mark.parametrize("blank", [" ", "\n", " \n"])
def test_a_million_blanks_are_packed(spark, vocabularies, blank):
    from tokenizers import Tokenizer

    path, text = os.path.join(vocabularies, "byte_bpe_50k.json"), "One" + blank * (1_000_000 // len(blank)) + "two."
    ids = b"".join(r["ids"] for r in token_pieces(docs(spark, [(1, text)]), path).orderBy("piece").collect())
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [0]


def test_plan_uses_up_all_lengths_exactly():
    counts = Counter(random.Random(4).choices(range(1, 65), k=3000))
    plan = plan_sequences(counts, 64)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        for x in lengths:
            used[x] += times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.02 * sum(x * n for x, n in counts.items()) / 64


def test_packed_pieces_lie_gapless_and_tokens_match_the_library(spark, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    source = odd_docs(spark)
    pieces = token_pieces(source, path, 256).withColumn("crc", F.crc32("ids"))
    got = pack_pieces(pieces, 256, order_by=("doc_id", "piece", "crc")).toPandas()
    tokens = Tokenizer.from_file(path)
    whole = [t or "" for (t,) in source.select("text").collect()] + ["a<|endoftext|>b"]
    expected = sum(len(tokens.encode(t, add_special_tokens=False).ids) + 1 for t in whole[:-1])
    assert got["length"].sum() == expected
    for _, group in got.sort_values("offset").groupby("sequence_id"):
        ends = (group["offset"] + group["length"]).tolist()
        assert group["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    one = got[got["doc_id"] == 8].sort_values("piece")
    ids = np.frombuffer(b"".join(one["ids"]), "<u4").tolist()
    assert ids == tokens.encode("é 漢字 🙂 ▁ \0 \x85", add_special_tokens=False).ids + [0]
    special = token_pieces(docs(spark, [(1, whole[-1])]), path).first()["ids"]
    assert np.frombuffer(special, "<u4").tolist() == tokens.encode(whole[-1], add_special_tokens=False).ids + [0]


# --- subword pieces

def small_vocabulary():
    pieces = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "a", "b", "ab", "ba", MARKER, MARKER + "a", MARKER + "ab"]
    scores = np.r_[np.full(257, -np.inf), -2.0, -2.1, -3.0, -3.5, -1.0, -2.5, -4.6]
    return Vocabulary(tuple(pieces), scores, tuple(range(1, 257)))


def spellings(word, vocabulary):
    """Every way to write a word in pieces, with its score."""
    if not word:
        return [((), 0.0)]
    return [((i, *rest), s + more) for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores))
            if s > -np.inf and word.startswith(p) for rest, more in spellings(word[len(p):], vocabulary)]


@pytest.mark.parametrize("word", ["ab", "aba", "babab", "abbaabab", ""])
def test_best_and_total_spelling_match_enumeration(word):
    vocabulary = small_vocabulary()
    ways = spellings(MARKER + word, vocabulary)
    best = UnigramEncoder(vocabulary).encode([word or None])[0]
    if word:
        assert math.isclose(sum(vocabulary.scores[best]), max(s for _, s in ways))
    lattice = PieceLattice(vocabulary, np.r_[vocabulary.scores, -30.0])
    total = lattice.log_probabilities([word.encode()])[0]
    assert math.isclose(total, np.logaddexp.reduce([s for _, s in ways]))
    uses = sum(np.exp(s - total) * np.bincount(way, minlength=len(lattice.weights)) for way, s in ways)
    assert np.allclose(lattice.expected_uses([word.encode()]), uses)


def test_every_text_is_decoded_again(spark, vocabularies):
    got = encode_documents(odd_docs(spark), os.path.join(vocabularies, "piece_bpe_32k.model"))
    assert [r["decoded_equal"] for r in got.collect()] == [True] * 11


def test_runs_of_blanks_take_the_best_path(vocabularies):
    vocabulary = Vocabulary.read(os.path.join(vocabularies, "piece_bpe_32k.model"))
    encoder = UnigramEncoder(vocabulary)
    pieces = lambda text: [vocabulary.pieces[i] for i in encoder.encode([text])[0]]
    assert pieces("if\n" + 16 * " " + "\n  \n") == [MARKER + "if", "<0x0A>", 16 * MARKER, "<0x0A>", 2 * MARKER, "<0x0A>"]
    assert pieces("a     return") == [MARKER + "a", 4 * MARKER, MARKER + "return"]
    for n in (63, 64, 65, 77, 200):  # long runs are searched apart, with equal scores
        for word in ("", "return", "(x"):
            segment = (n * MARKER + word).encode()
            (whole,), _ = encoder._searched([segment])
            assert math.isclose(vocabulary.scores[encoder.best_paths([segment])[0]].sum(), vocabulary.scores[whole].sum())
    for text in ("  a  ▁  b \n ▁▁ ", 40 * " ", "\n" + 17 * " " + "x"):
        assert encoder.decode(encoder.encode([text])[0]) == text


def test_likelihood_counts_and_base(spark, vocabularies):
    texts = [(1, "A b b"), (2, "b\vc"), (3, None), (4, "b zzz a")]
    source = docs(spark, texts)
    model = fit_corpus_model(source, os.path.join(vocabularies, "piece_bpe_32k.model"), F.col("doc_id") == 4)
    assert (model.train_tokens, model.distinct) == (8, 4)
    got = {r["doc_id"]: r for r in score_documents(source, model).collect()}
    assert [(got[i]["n_tokens"], got[i]["n_known"]) for i in (1, 2, 3, 4)] == [(4, 4), (3, 3), (1, 1), (4, 3)]
    base = lambda *counts: sum(math.log10((c + 1) / 13) for c in counts)
    assert math.isclose(got[4]["base_score"], base(3, 0, 1, 3))
    assert math.isclose(got[3]["base_score"], base(3))
    assert all(-200 < r["score"] < 0 for r in got.values())


def test_likelihood_of_odd_rows(spark, vocabularies):
    source = odd_docs(spark)
    model = fit_corpus_model(source, os.path.join(vocabularies, "piece_bpe_32k.model"), F.lit(False), rounds=1)
    got = score_documents(source, model).collect()
    assert len(got) == 11 and all(math.isfinite(r["score"]) and r["n_known"] == r["n_tokens"] for r in got)


# --- near duplicates

def test_later_near_copies_of_lines_go(spark):
    line = prose(5, 40).split()
    near = " ".join([*line[:-1], "other"])
    texts = [(1, " ".join(line) + "\nshort line"), (2, "short line\n" + near), (3, prose(6, 12)), (3, prose(6, 12)),
             (4, prose(6, 12) + "\n" + prose(7, 40)), (None, None), (5, "")]
    got = Counter(map(tuple, without_repeated_lines(docs(spark, texts), min_words=5).collect()))
    assert got == Counter([(1, " ".join(line) + "\nshort line"), (2, "short line"), (3, prose(6, 12)),
                           (3, prose(6, 12)), (4, prose(7, 40)), (None, None), (5, "")])


def test_later_copies_of_short_lines_go(spark):
    texts = [(1, "Title\n\nall rights reserved\none two three four"), (2, "title\n\nAll rights reserved\nall rights"),
             (3, "one two three four five\nTitle\n \nrights"), (4, "Title\nall rights reserved")]
    got = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: "\nall rights", 3: " \nrights", 4: ""}


def test_lines_match_brute_force_in_a_large_group(spark):
    rng, base, texts = random.Random(8), [f"w{i}" for i in range(30)], []
    for i in range(600):  # long enough lists to be split
        words = list(base)
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(30)] = f"v{rng.randrange(40)}"
        texts.append((i, " ".join(words)))
    got = {r["doc_id"] for r in without_repeated_lines(docs(spark, texts)).where("text != ''").collect()}
    sets = [set(t.split()) for _, t in texts]
    kept = {i for i, x in enumerate(sets) if not any(10 * len(x & y) >= 8 * len(x | y) for y in sets[:i])}
    assert got == kept


def test_lines_of_a_template_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lines, "LONG_LIST", 40)
    monkeypatch.setattr(lines, "BLOCK", 32)
    rng, texts = random.Random(9), []
    for i in range(700):
        size = rng.choice([3, 4, 6, 7, 8, 9, 10, 12, 70])
        changed = rng.randrange(1, 2 + size // 5)
        texts.append((i, " ".join([f"w{k}" for k in range(size - changed)] + [f"v{rng.randrange(60)}" for _ in range(changed)])))
    got = {r["doc_id"] for r in without_repeated_lines(docs(spark, texts)).where("text != ''").collect()}
    sets = [set(t.split()) for _, t in texts]
    assert got == {i for i, x in enumerate(sets) if not any(10 * len(x & y) >= 8 * len(x | y) for y in sets[:i])}


def test_each_near_copy_is_first_compared_with_one_earlier_line():
    n, none = 500, np.zeros(500, dtype=np.int64)
    keys = np.random.default_rng(3).permutation(n)
    changed = np.where(keys > 0, 1 << keys % 60, 0)  # the first line, and copies of it with a word changed
    later, earlier, apart = lines._closest(none, keys, none + 20, none, (changed, none), 800)
    assert sorted(later) == list(range(1, n)) and (earlier < later).all()
    assert {(a, b) for a, b in zip(later, earlier) if a > 60} == {(k, k % 60 or 60) for k in range(61, n)}
    assert set(apart[later > 60]) == {0}


def test_lists_with_several_candidates_are_noted():
    word, keys, none = np.array([1, 1, 1, 2, 2]), np.array([0, 1, 2, 0, 2]), np.zeros(5, dtype=np.int64)
    count = np.zeros(5, dtype=np.int64)
    later, earlier, _ = lines._closest(word, keys, none + 20, none, (none, none), 800, count)
    assert list(zip(later, earlier)) == [(1, 0), (2, 0), (2, 0)]
    assert count.tolist() == [0, 1, 2, 0, 1]


def test_only_texts_with_wanted_lines_are_cut_again(spark):
    texts = docs(spark, [(1, "a b c\nd e f"), (2, "a b c\ng h i"), (3, "j k l")])
    counts = spark.sparkContext.broadcast(lines._bucket_counts(texts, "text"))
    cut = lines.LineSets(counts.value)
    key = int(next(cut.of(pa.array(["a b c"]), 1)).keys()[0])
    involved = texts.where("doc_id = 1").select(F.lit(key).alias("hash"), F.xxhash64("text").alias("text_key"))
    assert [r["hash"] for r in lines._sets_of(texts, "text", counts, involved, 1).collect()] == [key]


def test_a_large_group_of_lines_is_dealt_into_small_cells(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 50)
    every = spark.range(400).select(F.lit(1).cast("long").alias("group"), F.col("id").alias("key"))
    x, y = lines._in_cells(every.where("key < 120"), every)
    for side in (x, y):
        assert side.groupBy("row", "column").count().agg(F.max("count")).first()[0] < 100
    met = x.alias("x").join(y.alias("y"), ["group", "row", "column"]).groupBy("x.key", "y.key").count()
    assert met.agg(F.count("*"), F.max("count")).first()[:] == (120 * 400, 1)


def test_lines_that_differ_in_one_of_many_words_are_told_apart(spark):
    texts = [(i, "\n".join(f"order number {k * 7919 % 1000003:x}z{k}" for k in range(i * 2000, i * 2000 + 2000)))
             for i in range(100)]
    kept = without_repeated_lines(docs(spark, texts)).select(F.sum(F.size(F.split("text", "\n")))).first()[0]
    assert kept == 200_000


def test_lines_of_odd_rows(spark):
    source = odd_docs(spark)
    got = without_repeated_lines(source)
    assert got.columns == source.columns and got.count() == 11


def test_fingerprint_follows_its_definition():
    words = prose(9, 50).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(47)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 47)
    assert fingerprint(" ".join(words).upper()) == bits
    assert fingerprint("One  two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_tree_finds_all_values_within_the_radius():
    rng, tree, values = random.Random(1), BKTree(4), []
    for _ in range(400):
        value = rng.choice(values) ^ (1 << rng.randrange(64)) if values and rng.random() < .7 else rng.getrandbits(64)
        assert sorted(tree.add(value)) == [i for i, v in enumerate(values) if (v ^ value).bit_count() <= 4]
        values.append(value)


def test_simhash_groups_match_brute_force(spark):
    texts = []
    for i in range(120):
        words = prose(i // 4, 200).split()
        words[i % 4 * 7] = "changed"
        texts.append((i, " ".join(words)))
    prints = [fingerprint(t) for _, t in texts]
    links = [(a, b) for a in range(120) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert links
    got = {r["doc_id"]: r["component_id"] for r in simhash_components(docs(spark, texts)).collect()}
    assert got == dict(enumerate(brute_components(120, links)))


def test_one_row_of_each_group_stays(spark):
    got = [r["doc_id"] for r in one_of_each_group(odd_docs(spark)).collect()]
    assert sorted(got, key=str) == [1, 2, 6, 7, 8, None]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 24))
    vectors = np.repeat(centres, 10, axis=0) + rng.standard_normal((600, 24)) * rng.uniform(0, .35, (600, 1))
    vectors = vectors.astype(np.float32)
    vectors[5] = vectors[17]
    odd = [(600, None), (601, [0.0] * 24), (602, [None] * 24), (603, [float("nan")] * 24), (604, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = {r["vec_id"]: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                                  leaf_size=64).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    roots = brute_components(600, list(zip(*np.nonzero(near))))
    assert [got[i]["n_links"] for i in range(605)] == [*near.sum(axis=1), 0, 0, 0, 0, 0]
    assert [got[i]["component_id"] for i in range(605)] == [*roots, 600, 601, 602, 603, 604]


# --- archives

def test_embeddings_of_two_lengths_link_among_their_own(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.01, 0.0]), (5, [1.0, 0.0, 0.0]),
            (6, [0.0, 0.0]), (7, None), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(*row, 1, "k") for row in rows], "vec_id long, embedding array<double>, key int, of string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_embeddings(table).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7), None: (0, None)}


def test_merged_index_is_in_global_order(spark, tmp_path):
    rng = random.Random(12)
    pages = [(i, f"https://{rng.choice('abc')}.example/{rng.randrange(40)}", prose(i, 5)) for i in range(300)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    runs = [write_archives(table.where(F.col("page_id") % 8 == k), str(tmp_path), captured_at="2026-02-03T04:05:06Z")
            for k in range(8)]
    index = merge_runs(reduce(DataFrame.union, runs))
    entries = [(r["url_key"], r["captured_at"], r["page_id"]) for r in index.collect()]
    assert len(entries) == 300 and entries == sorted(entries)
    records = archive_history(table, str(tmp_path / "again"))
    assert [r["page_id"] for r in records.orderBy("place").collect()] == [page for *_, page in entries]
    assert read_archives(index, str(tmp_path)).select(F.spark_partition_id()).distinct().count() > 1


def test_loser_tree_merges_sorted_runs():
    for k in range(8):
        runs = [sorted(random.Random(k * 10 + i).choices(range(50), k=i * 3)) for i in range(k)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_pages_come_back_from_the_archives(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = [(3, "http://b.example/x", long), (1, "http://a.example/", long), (2, None, long), (4, "bad url[", "tiny"),
             (5, "http://a.example/", "tiny"), (6, "http://a.example/", None), (None, "http://c.example", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = archive_history(frame, str(tmp_path / "warc")).collect()
    assert all(r["intact"] for r in got)
    assert {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got} == {
        1: (360, "response", None), 2: (360, "revisit", 1), 3: (360, "revisit", 1), 4: (4, "response", None),
        5: (4, "response", None), 6: (0, "response", None), None: (360, "response", None)}


# --- fingerprints

def test_equal_samples_estimate_weighted_jaccard():
    a, b = prose(11, 400).split(), prose(12, 250).split() + prose(11, 400).split()[:200]
    x, y = Counter(a), Counter(b)
    exact = sum((x & y).values()) / sum((x | y).values())
    sampler = ConsistentSampler(4096)
    found = likeness(sampler.signature(" ".join(a)), sampler.signature(" ".join(b)))
    assert abs(found - exact) < 0.04


def test_edits_use_the_next_document(spark):
    import hashlib

    texts = [(i * 3, prose(i, 5 + i)) for i in range(40)]
    got = {r["doc_id"]: r for r in edit_robustness(docs(spark, texts)).collect()}
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        edited = text[:len(text) - n] + following[:n]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert edit_robustness(odd_docs(spark)).count() == 11


# --- classifiers

@pytest.mark.parametrize("fit, score, label", [(fit_quality, quality_score, "quality"), (fit_toxicity, toxicity_score, "toxic")])
def test_classifiers_on_held_out_rows(spark, fit, score, label):
    def text(i):
        plain = prose(i, 80)
        return plain if i % 3 else plain.upper().replace(" ", "!! ") if label == "quality" else plain + " grumblefoo"
    source = docs(spark, [(i, text(i)) for i in range(300)])
    good = 1 if label == "quality" else 0
    labels = spark.createDataFrame([(i, good if i % 3 else 1 - good) for i in range(300)], f"doc_id long, {label} int")
    model = fit(source, labels, F.col("doc_id") < 200)
    got = source.where("doc_id >= 200").select("doc_id", score("text", model).alias("p")).collect()
    right = sum((r["p"] >= 0.5) == (good == (1 if r["doc_id"] % 3 else 0)) for r in got)
    assert right >= 95
    assert all(0 <= r["p"] <= 1 for r in odd_docs(spark).select(score("text", model).alias("p")).collect())
    untrained = fit(source, labels.where("false"))
    assert source.select(score("text", untrained).alias("p")).first()["p"] == pytest.approx(0.5)


# --- empty tables

def test_empty_tables_give_empty_results(spark, vocabularies, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = os.path.join(vocabularies, "piece_bpe_32k.model")
    pieces = token_pieces(none, os.path.join(vocabularies, "byte_bpe_50k.json"))
    results = [pack_pieces(pieces, 2048), encode_documents(none, model), simhash_components(none), edit_robustness(none),
               without_repeated_lines(none), one_of_each_group(none),
               score_documents(none, fit_corpus_model(none, model, F.lit(False))),
               link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               archive_history(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))]
    assert [r.count() for r in results] == [0] * 9
