"""Text operators against plain Python over the same small rows."""

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from slotledger.llm import quality, shingle_join
from slotledger.llm.mixing import mix_sources
from slotledger.llm.packing import pack_documents
from slotledger.llm.quality import judge_quality
from slotledger.llm.shingle_join import blocks_of, candidate_links, family_texts, links_between, similar_documents
from slotledger.llm.tokencount import count_tokens
from slotledger.llm.tokenfiles import read_token_files, write_token_files
from slotledger.sources.workspace import fresh_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def encoded(df, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(name))
    return {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in texts(df).items()}


def test_token_counts_equal_encoding_whole_texts(odd_docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd_docs, vocabulary("piece_bpe_32k.model")).collect()}
    want = {i: (len(t.encode()), len(model.encode(t)), len(model.encode(t)) > 4096) for i, t in texts(odd_docs).items()}
    assert got == want


def test_token_files_round_trip(spark, odd_docs):
    folder = fresh_run_dir(spark, "token-files")
    write_token_files(odd_docs, vocabulary("byte_bpe_50k.json"), folder)
    got, at, want = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, folder).collect()}, 0, {}
    for i, ids in sorted(encoded(odd_docs, "byte_bpe_50k.json").items()):
        want[i] = (at, len(ids), zlib.crc32(array("I", ids).tobytes()))
        at += len(ids)
    assert got == want


def test_packed_sequences_hold_every_token_once(odd_docs):
    rows = pack_documents(odd_docs.union(odd_docs.where("doc_id = 1")), vocabulary("word_bpe_49k.json"), capacity=64).collect()
    ids, want = encoded(odd_docs, "word_bpe_49k.json"), Counter()
    for i in [*ids, 1]:
        for at in range(0, len(ids[i]), 64):
            part = ids[i][at:at + 64]
            want[i, at // 64, at, len(part), zlib.crc32(array("I", part).tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(bins) <= -(-sum(r.length for r in rows) // 64) + 1


def test_similar_documents_equal_brute_force(odd_docs):
    sets = {}
    for i, t in texts(odd_docs).items():
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(t)]
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(odd_docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert got[2][1] == 1 and got[8][1] == 7 and got[10][1] == 9


def test_large_families_of_near_copies_equal_brute_force(spark):
    # Made-up texts: 300 copies of one with other words changed in each, and 100 that share only a passage.
    from tests.llm.conftest import text

    base, passage, rows = text(21, 60).split(), text(22, 12), []
    for i in range(300):
        words = list(base)
        for k in range(i % 3):
            words[(i * 7 + k * 29) % 60] = f"changed{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, f"{passage} {text(500 + i, 10 + i % 50)}") for i in range(100)]
    sets = {}
    for i, t in rows:
        w = [x.lower() if x.isascii() else x for x in WORD.findall(t)]
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == group and 1 < len(set(group.values())) < 400


def test_only_texts_in_families_move(spark):
    # Made-up documents, of which two are in a family that is compared in three blocks.
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id int, text string")
    placed = spark.createDataFrame([(i, 3, b) for i in (3, 7) for b in range(3)], "node bigint, component bigint, block_a int")
    assert sorted(map(tuple, family_texts(docs, placed).collect())) == [(3, "text 3"), (7, "text 7")]


def test_split_families_keep_links_between_blocks(spark, monkeypatch):
    # Made-up texts: each of 60 differs in one more word from the one before, so only neighbours are similar.
    from tests.llm.conftest import text

    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 8 * 117)
    words, rows = text(31, 120).split(), []
    for i in range(60):
        words[(i * 37) % 120] = f"changed{i}"
        rows.append((i * 7 % 60, " ".join(words)))
    got = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 60


def test_texts_are_copied_by_the_size_of_their_family_not_by_its_members(spark):
    families = spark.range(2000).selectExpr("id as node", "0L as component", "100L as shingles")
    assert blocks_of(families, shingle_join.BLOCK_SHINGLES, "shingles").count() == 2000
    assert blocks_of(families, 50_000, "shingles").count() == 4 * 2000


def test_blocks_are_compared_part_by_part(monkeypatch):
    # Made-up sets: each shares 95 of 100 numbers with the next; every tenth set starts a new chain.
    monkeypatch.setattr(shingle_join, "BLOCK", 4)
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(1000 * (i // 10) + 5 * (i % 10)) for i in range(50)]
    nodes, order = np.arange(50) * 3, np.random.default_rng(1).permutation(50)
    links = links_between(nodes, sets, order, order, 85)
    assert len(links) == 45 and {a // 30 == b // 30 for a, b in links} == {True}
    assert len(links_between(nodes, sets, order[:25], order[25:], 85)) > 5
    assert links_between(nodes, sets, np.arange(10), np.arange(10, 20), 85) == []


def test_candidates_in_crowds_share_tokens_of_both_orders(spark):
    # Made-up sets: all 100 share the first order's token 7, but only neighbours share one of the second.
    rows = [(i, 10, [7], [i // 2]) for i in range(100)]
    sets = spark.createDataFrame(rows, "node bigint, n bigint, firsts array<bigint>, checks array<int>")
    assert {tuple(r) for r in candidate_links(sets, 85).collect()} == {(i, i + 1) for i in range(0, 100, 2)}


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 7), "big" if i % 3 else "small") for i in range(3000)] + [(3001, None, None), (3002, "", "void")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(map(tuple, mix_sources(docs).collect()), key=str) == sorted(map(tuple, got), key=str)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    # Weights 5, 2, 1, 5 for big, small, void, null; small stops at three times its size or its share.
    total, level = sum(sizes.values()), sum(sizes.values()) / 7
    assert abs(target["big"] - 5 * level) < 1e-6 * total and abs(target["small"] - 2 * level) < 1e-6 * total
    assert target["void"] == 0 and target[None] == 0
    assert all(abs(taken[s] - target[s]) <= 6 for s in target)


def test_quality_features_and_verdicts(spark, odd_docs):
    # Made-up good and poor texts: the poor ones carry marks on each word.
    from tests.llm.conftest import text

    good = [(100 + i, text(100 + i, 80)) for i in range(400)]
    poor = [(1000 + i, " ".join(w + "###" for w in text(1000 + i, 80).split())) for i in range(60)]
    again = [(2000, "one two three four five six seven eight nine\n" * 5)]
    docs = spark.createDataFrame(good + poor + again, "doc_id bigint, text string").unionByName(odd_docs.select("doc_id", "text"))
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good[::2] + poor[::2]], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    for i, t in texts(docs).items():
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert sum(got[i].kept for i, _ in good) >= 0.98 * len(good)
    assert not any(got[i].kept for i, _ in poor) and not got[2000].kept
    unlabelled = judge_quality(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_every_label_counts(spark):
    labels = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    parts = [quality.labelled_ids(labels, 1, held_out) for held_out in (False, True)]
    assert parts[0].union(parts[1]).distinct().count() == 50_000 and all(p.count() > 24_000 for p in parts)
    assert quality.labelled_ids(labels.withColumn("quality", F.lit(0)), 0, True).count() == 50_000


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert count_tokens(none, vocabulary("piece_bpe_32k.model")).count() == 0
    assert pack_documents(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert similar_documents(none).count() == 0
    assert mix_sources(none).count() == 0
    assert judge_quality(none, labels).count() == 0
    folder = fresh_run_dir(spark, "token-files")
    write_token_files(none, vocabulary("byte_bpe_50k.json"), folder)
    assert read_token_files(spark, folder).count() == 0
