"""The algorithms on their own, against brute force. All texts are made up."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from seisflow.llm import near_dedup
from seisflow.llm.line_dedup import patience_matches, repeated_lines
from seisflow.llm.near_dedup import aligned, order_sketches, shingles, short_sketches
from seisflow.llm.packing import Piece, WindowPacker, closest_fill
from seisflow.llm.quality import fit_tables
from seisflow.llm.segmentation import PieceLattice
from seisflow.llm.token_shards import training_slots
from seisflow.llm.tokens import WordEncoder
from seisflow.llm.toxicity import ClassModel

ODD_TEXTS = [
    "",
    " ",
    "One two, three!",
    "ΑΣ ΟΔΟΣ İstanbul ﬁn É é",
    "a\x1cb \x1f c d e\x85f",
    "don't we'll <|endoftext|> x<|startoftext|>y",
    "naïve 123 ½² ½, ** ## 漢字かな 🙂🙂",
    "word " * 3000,
    "▁ under ▁▁ mark\nline\ttab",
]


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_remembered_ids_equal_the_tokenizers(tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    plain, encoder = Tokenizer.from_file(path), WordEncoder(path)
    rng = random.Random(3)
    signs = "abAB éß Σς'’.,-_\n\t\x0b\x1c0129🙂漢²½"
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=60)) for _ in range(300)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_closest_fill_is_the_best_subset():
    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randint(1, 12) for _ in range(rng.randint(0, 8))]
        room = rng.randint(0, 40)
        counts = {n: items.count(n) for n in items}
        found = closest_fill(sorted(counts, reverse=True), counts, room)
        assert all(k <= counts[n] for n, k in found.items())
        sums = (sum(c) for r in range(len(items) + 1) for c in itertools.combinations(items, r))
        assert sum(n * k for n, k in found.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("pool", [2, 50])
def test_packing_keeps_every_id_once_without_padding(pool):
    rng = random.Random(pool)
    packer = WindowPacker(64, pool)
    documents = {i: os.urandom(4 * rng.choice([1, 3, 17, 60, 64, 65, 400])) for i in range(120)}
    windows = [w for i, d in documents.items() for w in packer.add(Piece(i, 0, d, len(d) // 4))]
    windows += packer.finish()
    seen = {i: b"" for i in documents}
    for window in windows:
        total = sum(p.length for p in window)
        assert total == 64 or (total < 64 and total & (total - 1) == 0)
    for p in sorted((p for w in windows for p in w), key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(seen[p.doc_id])
        seen[p.doc_id] += p.ids
    assert seen == documents


def _common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_banded_alignment_decides_like_the_full_table():
    rng = random.Random(5)
    for _ in range(400):
        a = [rng.randint(0, 30) for _ in range(rng.randint(1, 60))]
        b = [x for x in a if rng.random() > 0.08]
        for _ in range(rng.randint(0, 4)):
            b.insert(rng.randint(0, len(b)), rng.randint(0, 30))
        common = _common(a, b)
        expected = common >= 0.8 * (len(a) + len(b) - common) - 1e-9 and bool(b)
        assert aligned(np.array(a, "<u4"), np.array(b, "<u4")) == expected


def test_sketches_follow_order_and_repeats():
    words = np.random.default_rng(0).integers(1, 1 << 60, 400, dtype=np.uint64)
    items = shingles(words)
    assert (order_sketches(items) == order_sketches(items.copy())).all()
    assert len(shingles(words[:3])) == 1 and len(order_sketches(shingles(words[:3]))) == 28
    changed = words.copy()
    changed[7] += 1
    assert (order_sketches(items) == order_sketches(shingles(changed))).mean() > 0.5
    swapped = np.concatenate([words[200:], words[:200]])
    assert (order_sketches(items) == order_sketches(shingles(swapped))).mean() < 0.3


def test_similar_short_texts_of_different_lengths_share_a_sketch():
    words = np.random.default_rng(1).integers(1, 1 << 60, (200, 20), dtype=np.uint64)
    similar = 0
    for own in words:
        for n, m in itertools.combinations(range(5, 21), 2):
            a, b = shingles(own[:n]), shingles(own[:m])
            if aligned(a, b):
                similar += 1
                assert set(short_sketches(a)) & set(short_sketches(b))
    assert similar > 2000
    assert not len(short_sketches(shingles(np.arange(1, 40, dtype=np.uint64))))


def test_patience_diff_aligns_moved_and_repeated_lines():
    assert patience_matches([1, 2, 3, 4], [9, 2, 3, 8]) == [(1, 1), (2, 2)]
    assert patience_matches([1, 1, 1], [1, 1]) == [(0, 0), (1, 1)]
    assert repeated_lines([5, 6, 7], [1, 5, 6, 2, 7], [1, 4, 4, 1, 2], 5) == [1, 2]
    assert repeated_lines([], [1], [9], 5) == []


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_training_slots_are_a_permutation(total):
    slots = training_slots(np.arange(total), total, key=4)
    assert sorted(slots.tolist()) == list(range(total))
    if total > 100:
        assert (slots != training_slots(np.arange(total), total, key=5)).any()


def test_segmentations_are_the_best_ones_and_restore_the_text(tokenizers_dir):
    lattice = PieceLattice(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), best=4)

    def every(unit):
        if not unit:
            return [0.0]
        return [
            lattice.pieces[unit[:n]][0] + rest
            for n in range(1, len(unit) + 1)
            if unit[:n] in lattice.pieces
            for rest in every(unit[n:])
        ]

    for unit in ("▁the", "▁nation", "aa", "▁"):
        found = [s.score for s in lattice.unit_segmentations(unit, 4)]
        assert found == pytest.approx(sorted(every(unit), reverse=True)[:4])
    text = "▁the▁nation"
    whole = sorted(every(text), reverse=True)[:4]
    assert [s.score for s in lattice.encode("the nation")] == pytest.approx(whole)
    for text in ODD_TEXTS:
        found = lattice.encode(text)
        assert all(lattice.decode(s.ids) == text for s in found)
        assert len({s.ids for s in found}) == len(found)


def test_pairs_of_features_explain_what_single_ones_cannot():
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit_tables(x[:3000], y[:3000])
    right = (model.log_odds(x[3000:]) > 0) == y[3000:]
    assert right.mean() > 0.9
    assert np.isfinite(fit_tables(x[:0], y[:0]).log_odds(x)).all()


def test_class_probabilities_add_up_to_one():
    contexts = {"a": 9, "b": 4, "c": 3}
    model = ClassModel.from_counts(contexts, total=16 + 6, once=4, twice=1, thrice=1, four=1)
    shared = {"a": 0.2, "b": 0.1, "c": 0.1, "rare": 0.1, "unseen": 0.5}
    found = model.probabilities(shared)
    assert abs(sum(found.values()) - 1) < 1e-12
    assert found["rare"] / shared["rare"] == found["unseen"] / shared["unseen"] == model.backoff


def test_groups_with_the_same_leaders_give_each_pair_once(spark):
    # 30 texts that share all 28 sketches; the first three are linked already.
    waiting = spark.range(28).withColumnRenamed("id", "sketch").crossJoin(
        spark.range(30).selectExpr("id as first_id", "30L as n", "if(id < 3, 0L, id) as component")
    )
    links = spark.createDataFrame([(0, 1), (0, 2)], "a long, b long")
    found = [(r.a, r.b) for r in near_dedup._further_pairs(waiting, links, 4).collect()]
    assert len(found) == len(set(found)) and all(a < b and b > 2 for a, b in found)
    assert {b for a, b in found if a == 0} == set(range(3, 30))
    assert len({x for pair in found for x in pair if sum(x in p for p in found) >= 27}) <= 4
