"""Operators that compare documents or tokenise them, against brute force and the tokenizer libraries."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import decontamination, jaccard, packing, repeats, token_counts
from tidemark.llm.storage import Scratch


def _edited(words: list[str], edits: int, vocabulary: list[str], rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[rng.choice(vocabulary)], [], [words[at], rng.choice(vocabulary)]]) or words[at:at + 1]
    return words


@pytest.mark.parametrize("width,percent,members", [(3, 90, 512), (5, 80, 512), (1, 80, 512), (3, 90, 3), (5, 80, 4)])
def test_components_match_all_pairs(spark, monkeypatch, width, percent, members):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", members)
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(2000)]
    passage = rng.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", "  ", "w1", "W1"]
    for b in range(40):
        base = rng.choices(vocabulary, k=rng.choice([9, 11, 13, 21, 40, 150])) + passage * (b % 3 == 0)
        texts += [" ".join(_edited(base, rng.randint(0, len(base) // 30 + 1), vocabulary, rng))
                  for _ in range(rng.choice([1, 2, 8, 25]))]
    found = {r.doc_id: r for r in jaccard.similar_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), width, percent).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(frozenset(tuple(words[k:k + width]) for k in range(len(words) - width + 1))
                    or frozenset([tuple(words)] if words else []))
    root = list(range(len(texts)))
    for x, a in enumerate(sets):
        for y, b in enumerate(sets[:x]):
            both = len(a & b)
            if a and b and 100 * both >= percent * (len(a) + len(b) - both):
                low, high = sorted((root[x], root[y]))
                root = [low if r == high else r for r in root]
    for k, own in enumerate(sets):
        assert (found[k].n_shingles, found[k].component_id) == (len(own), root[k])


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_as_many_segments_as_they_need(percent):
    rng = np.random.default_rng(8)
    for _ in range(3000):
        both = int(rng.integers(percent // (100 - percent), 80))
        extra = int(rng.integers(1, both * (100 - percent) // percent + 1))
        values = rng.integers(0, 1 << 64, both + extra, dtype=np.uint64)
        left = both + int(rng.integers(0, extra + 1))
        sets = [np.sort(values[:left]), np.sort(np.concatenate([values[:both], values[left:]]))]
        sizes = np.array([len(s) for s in sets])
        text, segment, need = jaccard.segment_hashes(
            np.repeat([0, 1], sizes), np.concatenate(sets), sizes, percent)
        needs = [dict(zip(segment[text == k].tolist(), need[text == k].tolist())) for k in (0, 1)]
        common = needs[0].keys() & needs[1].keys()
        assert common and len(common) >= min(max(needs[0][s], needs[1][s]) for s in common)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_documents(none).count() == 0 and repeats.without_repeats(none).count() == 0
    twice = spark.createDataFrame([(1, "a b c", 5), (1, "a b c", 5), (2, "A b  c", 6)], "doc_id long, text string, root int")
    assert [tuple(r) for r in jaccard.distinct_documents(twice).collect()] == [(1, "a b c", 5)]


@pytest.mark.parametrize("crowded", [2000, 3])
def test_removed_bytes_match_a_search_of_all_strings(spark, crowded):
    rng = random.Random(3)
    parts = ["".join(rng.choices("abcdé ", k=rng.randint(80, 400))) for _ in range(10)]
    texts: list[str | None] = [None, ""]
    for k in range(150):
        texts.append("".join(rng.choice([rng.choice(parts), rng.choice(parts)[:rng.randint(20, 150)], "xyz" * 60, str(k)])
                             for _ in range(rng.randint(0, 6))))
    rows = list(enumerate(texts))
    found = repeats.without_repeats(
        spark.createDataFrame([*rows, rows[9]], "doc_id long, text string").repartition(4), crowded).collect()
    seen: set[bytes] = set()
    expected = {}
    for k, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[k] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                       bytes(c for c, g in zip(data, gone) if not g))
    assert len(found) == len(rows) + 1
    for row in found:
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id]


def test_a_crowded_passage_leaves_one_open_row_per_string():
    passage = "".join(random.Random(6).choices("abcdefgh ", k=150)).encode()
    units = [{"anchor": 1, "at": 3, "n": 51}]
    batch = pa.RecordBatch.from_pylist(
        [{"doc": k, "digest": 0, "data": b"%03d" % k + passage, "units": units} for k in range(500)])
    rows = [row for out in repeats._crowded_strings([batch]) for row in out.to_pylist()]
    assert [(r["doc"], r["at"]) for r in rows if not r["settled"]] == [(0, 3 + k) for k in range(51)]
    assert [(r["doc"], r["at"], r["n"]) for r in rows if r["settled"]] == [(k, 3, 51) for k in range(1, 500)]


def test_the_ends_of_a_crowded_passage_leave_few_strings_to_compare(spark, monkeypatch):
    kept = {}
    keep = Scratch.keep

    def counted(self, df, name):
        table = keep(self, df, name)
        kept[name] = table.count()
        return table

    monkeypatch.setattr(Scratch, "keep", counted)
    rng = random.Random(7)
    passage, *others = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(401)]
    texts = [(k, text[:150] + passage + text[150:]) for k, text in enumerate(others)]
    found = repeats.without_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), 50).collect()
    assert all(r.n_removed >= 300 if r.doc_id else r.n_removed == 0 for r in found)
    # Each document has two ends of the passage, and each end leaves one part of at most 13 strings.
    assert 0 < kept["strings"] <= 2 * 13 * len(texts)


def test_longest_previous_factors_of_a_word():
    text = "abracadabra"
    order = sorted(range(len(text)), key=lambda k: text[k:])
    shared = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    best = [max([len(os.path.commonprefix([text[a:], text[k:]])) for a in range(k)], default=0) for k in range(len(text))]
    assert repeats.longest_previous_factors(np.array(order), np.array(shared)).tolist() == best


def test_edited_items_are_found_and_others_are_not(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    items = [(k, " ".join(rng.choices(words, k=30))) for k in range(20)] + [(90, None), (91, "!!"), (92, "short one")]
    rows = [(None, None), (1000, ""), (1001, "a short, ONE here")]
    for k, text in items[:20]:
        at = rng.randrange(20, len(text) - 20)
        edited = text[:at] + "q" + text[at + 1:]
        rows.append((k, " ".join(rng.choices(words, k=50)) + "\n" + edited.upper() + ". " + " ".join(rng.choices(words, k=9))))
        rows.append((100 + k, " ".join(rng.choices(words, k=90))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert found == {(k, k) for k in range(20)} | {(1001, 92)}
    assert decontamination.uncontaminated(docs, benchmark).count() == len(rows) - 21


def test_clean_documents_stay_when_a_leaked_one_shares_their_id(spark):
    rows = [(None, "this is the answer"), (None, "clean"), (1, "the answer again"), (1, "clean as well")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "the answer")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.uncontaminated(docs, benchmark).collect()} == {rows[1], rows[3]}


def test_short_items_match_whole_words_only(spark):
    docs = spark.createDataFrame([(1, "I know nothing"), (2, "Oh no, not now"), (3, "No")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "no")], "item_id long, text string")
    assert sorted(map(tuple, decontamination.leaked_passages(docs, benchmark).collect())) == [(2, 1, 0, 2), (3, 1, 0, 1)]


def test_edit_distance_within_matches_the_plain_table():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for k, char in enumerate(item, 1):
            new = [k]
            for at, other in enumerate(text, 1):
                new.append(min(row[at] + 1, new[-1] + 1, row[at - 1] + (char != other)))
            row = new
        assert decontamination.edit_distance_within(item, text)[0] == min(row)


TEXTS = [None, "", " ", "Hello,  World.\nIt's 3.5 o'clock", "日本語 é x\x01y \x01", "wort. " * 3000, "a\tb\vc\x85d İΣ <|endoftext|>x"]


def test_packed_ids_and_places(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choices(["some", "words", "again"], k=rng.randint(1, 1500))) for _ in range(60)]
    rows = packing.packed_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), path).collect()
    tokenizer, sequences, sizes = Tokenizer.from_file(path), collections.defaultdict(list), collections.Counter()
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    for row in rows:
        own = ids[row.doc_id][row.start:row.start + row.length]
        assert row.start == 2048 * row.piece and zlib.crc32(own.tobytes()) == row.ids_crc32
        sequences[row.sequence_id].append((row.offset, row.length))
        sizes[row.doc_id] += row.length
    assert [sizes[k] for k in range(len(texts))] == [len(i) for i in ids]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(sizes.values()) // 2048) + 2


def test_token_counts_match_the_library(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as model_pb2
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    vocabulary = token_counts.estimated_vocabulary(docs, path)
    model = model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    special = [model_pb2.ModelProto.SentencePiece.FromString(p.SerializeToString()) for p in model.pieces if p.type != 1]
    del model.pieces[:]
    model.pieces.extend([*special, *(model_pb2.ModelProto.SentencePiece(piece=p, score=s) for p, s in vocabulary)])
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for row in token_counts.token_counts(docs, vocabulary).collect():
        assert row.n_tokens == len(library.encode(TEXTS[row.doc_id] or "")), TEXTS[row.doc_id]


def test_common_words_count_as_the_model_splits_them(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    words = "the people who work in this house have often seen water under the table".split()
    docs = spark.createDataFrame([(k, " ".join(words[k:] + words[:k])) for k in range(len(words))], "doc_id long, text string")
    for row in token_counts.token_counts(docs, token_counts.estimated_vocabulary(docs, path)).collect():
        assert row.n_tokens == len(model.encode(" ".join(words)))


def test_a_large_group_travels_once_to_its_many_small_partners(spark):
    kept = {}

    class Kept(Scratch):
        def keep(self, df, name):
            kept[name] = super().keep(df, name)
            return kept[name]

    # Group 101 holds shingles 0 to 99, each further group 5 fewer than the one before it.
    sets = [(k, np.arange(5 * (k - 1), 100, dtype=np.uint64).tobytes()) for k in range(1, 20)]
    groups = spark.createDataFrame([(k, k + 100) for k, _ in sets], "member long, group long")
    pairs = spark.createDataFrame([(101, k + 100) for k, _ in sets[1:]], "one long, two long")
    found = jaccard._compared(spark.createDataFrame(sets, "member long, shingles binary"), groups, pairs, 80,
                              Kept(spark, "test"))
    assert {tuple(r) for r in found.where("a <> b").collect()} == {(2, 1), (3, 1), (4, 1), (5, 1)}
    assert kept["sides"].where("group = 101").count() == 1
