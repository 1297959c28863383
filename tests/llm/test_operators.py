"""The operators on small tables with nulls, empty and long texts, ties and
repeated rows. All texts are made up for the tests."""

import os
import random
import time
import zlib

import numpy as np
import pytest

from seisflow.llm import (
    embedding_join,
    exact_dedup,
    html_text,
    line_dedup,
    near_dedup,
    packing,
    quality,
    segmentation,
    token_shards,
    toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string, score double, text_sha256 string, key int"
_RNG = random.Random(11)


def prose(words, seed=None):
    rng = random.Random(seed) if seed is not None else _RNG
    return " ".join("".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, 0.5, "x", 1) for i, t in texts], DOCUMENTS)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(30_000, 1)
    texts = [(1, None), (2, ""), (3, "  \n"), (4, "one"), (5, long), (6, long), (6, long), (None, "one"), (None, None)]
    return documents(spark, texts)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_duplicates(spark, odd, empty):
    found = exact_dedup.exact_duplicates(documents(spark, [(5, "a b"), (3, "ab"), (9, "a  b"), (1, "A b"), (4, None), (2, "\t")]))
    assert {r[:4] for r in rows(found)} == {
        (5, 9, 3, False), (3, 9, 3, False), (9, 9, 3, True), (1, 1, 1, True), (4, 2, 2, False), (2, 2, 2, True)
    }
    assert exact_dedup.exact_duplicates(odd).count() == odd.count()
    assert rows(exact_dedup.exact_duplicates(empty)) == []


def test_near_duplicates(spark, odd, empty):
    base = prose(300).split()
    edited = [base[:k] + ["changed"] + base[k + 1 :] for k in (20, 150, 280)]
    texts = [(10, " ".join(base).upper() + "!"), (11, " ".join(base)), (20, prose(300)), (30, " ".join(base[150:] + base[:150]))]
    texts += [(12 + i, " ".join(w)) for i, w in enumerate(edited)]
    found = {r[0]: r[1:] for r in rows(near_dedup.near_duplicates(documents(spark, texts)))}
    assert {i: found[i][0] for i in (10, 11, 12, 13, 14, 20)} == {10: 10, 11: 10, 12: 10, 13: 10, 14: 10, 20: 20}
    assert found[30] == (30, True)  # the same halves in another order
    got = rows(near_dedup.near_duplicates(odd))
    assert len(got) == odd.count()
    assert {r for r in got if r[0] in (1, 2, 3, 5, 6)} == {(1, 1, True), (2, 2, True), (3, 3, True), (5, 5, True), (6, 5, False)}
    assert rows(near_dedup.near_duplicates(empty)) == []


def test_copies_that_are_only_like_their_original_join_its_class(spark):
    rng = random.Random(21)
    texts = []
    for family in range(3):
        original = prose(300, family).split()
        texts.append((family * 1000 + 500, " ".join(original)))
        for copy in range(100):
            words = list(original)
            for k in rng.sample(range(5, 295, 10), 6):  # each change costs five shingles
                words[k] = f"changed{copy}x{k}"
            texts.append((family * 1000 + copy, " ".join(words)))
    found = rows(near_dedup.near_duplicates(documents(spark, texts)))
    assert {r[:2] for r in found} == {(i, i // 1000 * 1000) for i, _ in texts}


def test_comparisons_of_texts_that_share_a_passage_grow_in_proportion(spark, monkeypatch):
    passage, pairs, stored = prose(60, 5), [], near_dedup.stored

    def counted(df, name):
        df = stored(df, name)
        if name == "candidate-pairs":
            pairs[-1] += df.count()
        return df

    monkeypatch.setattr(near_dedup, "stored", counted)
    for size in (200, 800):
        pairs.append(0)
        texts = [(k, f"{passage} {prose(14, 100 + k)}") for k in range(size)]
        texts += [(1000 + k, texts[k][1] + " more") for k in range(0, size, 50)]
        found = {r[0]: r[1] for r in rows(near_dedup.near_duplicates(documents(spark, texts)))}
        assert found == {i: i % 1000 for i, _ in texts}
    assert pairs[1] < 6 * pairs[0]  # comparing all pairs would take 16 times as many


def test_short_texts_that_differ_by_a_word_at_an_end(spark):
    words = prose(60, 5).split()
    texts = [(1, " ".join(words[:8])), (2, " ".join(words[:9])), (3, " ".join(words[20:29])), (4, " ".join(words[19:29]))]
    found = rows(near_dedup.near_duplicates(documents(spark, [*texts, (5, words[40]), (6, " ".join(words[40:42]))])))
    assert {r[:2] for r in found} == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6)}


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 900)] + 0.24 * rng.normal(size=(900, 16))).astype(np.float32)
    x[5] = x[6] = x[7]
    labels = [int(i) for i in rng.integers(0, 2, 900)]
    labels[5] = labels[6] = labels[7] = 1
    data = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, x[5].tolist(), None), (905, [], 1)]
    found = embedding_join.similar_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>, label int"))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 2000
    component = np.arange(900)
    while True:
        step = np.minimum(component, np.where(linked, component, 900).min(axis=1))
        if (step == component).all():
            break
        component = step
    expected = {i: (int(n), int(c), i == c) for i, (n, c) in enumerate(zip(linked.sum(axis=1), component))}
    expected |= {i: (0, i, True) for i, *_ in odd}
    assert {r[0]: r[1:] for r in rows(found)} == expected


def test_packing(spark, odd, empty, tokenizer):
    found = rows(packing.pack_documents(odd, tokenizer).select("doc_id", "length", "doc_tokens", "sequence_id", "offset"))
    assert sum(1 for r in found if r[2] == 1) == 4  # texts without words are their end mark alone
    ends = {}
    for _, length, _, sequence, offset in sorted(found, key=lambda r: r[3:]):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) == 2048
    assert rows(packing.pack_documents(empty, tokenizer)) == []


def test_training_shards_can_be_read_back(spark, odd, empty, tokenizer, tmp_path):
    index = token_shards.write_training_shards(odd, tokenizer, f"file:{tmp_path}", sequence_tokens=64, shard_sequences=100)
    found = sorted(rows(index.select("slot", "shard", "byte_offset", "tokens", "crc32")))
    assert [r[0] for r in found] == list(range(len(found)))
    for slot, shard, offset, tokens, crc in found:
        data = (tmp_path / shard).read_bytes()[offset : offset + 128]
        assert (slot // 100, offset) == (int(shard[6:12]), slot % 100 * 128)
        assert len(data) == 128 and zlib.crc32(data) == crc and 0 < tokens <= 64
    assert rows(token_shards.write_training_shards(empty, tokenizer, str(tmp_path / "none"))) == []


def test_repeated_passages(spark, odd, empty):
    passage = "\n".join(prose(12) for _ in range(5))
    texts = [(1, f"{prose(9)}\n{passage}"), (2, f"first line of two\n{passage}\nlast line of two"), (3, passage), (4, "ok\n" + prose(20)), (5, "ok")]
    found = {r[0]: r[1:] for r in rows(line_dedup.remove_repeated_passages(documents(spark, texts)))}
    assert found[1] == (texts[0][1], 0) and found[4] == (texts[3][1], 0) and found[5] == ("ok", 0)
    assert found[2] == ("first line of two\nlast line of two", 5) and found[3] == ("", 5)
    got = rows(line_dedup.remove_repeated_passages(odd))
    assert len(got) == odd.count() and (1, None, 0) in got and (None, "one", 0) in got and (6, "", 1) in got
    assert rows(line_dedup.remove_repeated_passages(empty)) == []


def test_passages_are_found_whoever_had_their_lines_first(spark):
    a, b = "one two three", "four five six"
    texts = [(1, f"{a}\n{prose(9)}"), (2, f"{prose(9)}\n{b}"), (3, f"{prose(9)}\n{a}\n{b}"), (4, f"{b}\n\n{a}\n{b}\nend")]
    found = {r[0]: r[1:] for r in rows(line_dedup.remove_repeated_passages(documents(spark, texts)))}
    assert [found[i] for i in (1, 2, 3)] == [(t, 0) for _, t in texts[:3]]
    assert found[4] == (f"{b}\n\nend", 2)


def test_repeated_passages_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    common = [prose(rng.randint(1, 4), 50 + k) if k % 7 else "" for k in range(40)]
    texts = []
    for i in range(60):
        lines = []
        for start in sorted(rng.sample(range(0, 40, 8), rng.randint(0, 4))):
            at = start + rng.randint(0, 4)
            lines += [prose(rng.randint(1, 6)), *common[at : start + rng.randint(4, 8)]]
        texts.append((i, "\n".join([*lines, prose(3)])))
    split = {i: t.split("\n") for i, t in texts}
    expected = {}
    for i, own in split.items():
        sizes = [len(x.split()) for x in own]
        gone = {k for j in range(i) for k in line_dedup.repeated_lines(split[j], own, sizes, line_dedup.BLOCK_WORDS)}
        expected[i] = ("\n".join(x for k, x in enumerate(own) if k not in gone), len(gone))
    found = {r[0]: r[1:] for r in rows(line_dedup.remove_repeated_passages(documents(spark, texts)))}
    assert sum(n for _, n in expected.values()) > 100 and found == expected


def test_page_text(spark):
    def page(body, menu="Home"):
        return f"<html><head><title>T</title></head><body><nav>{menu}</nav>{body}<footer>&copy; us</footer></body></html>"

    article = "<div class='post-7'><h1>A &amp; B</h1><p>First <b>bo</b>ld\n text<br>here.<p>Second.</div><div class='comments'><p>I like it</p></div>"
    table = [
        (1, "https://a.example/1", page(article)),
        (2, "https://a.example/2", page("<div class='post-8'><p>Short.</p></div><div class='teaser'><p>A much longer teaser text.</p></div>")),
        (3, "https://a.example/3", page(article)),
        (4, None, page("<p>No host</p><!-- <p>x</p> --><script>var a = '<p>y</p>'</script><form>Send</form>")),
        (5, "https://b.example/", None),
        (6, "b.example", "<p>open <a href='x"),
        (7, "https://b.example/", "plain &lt;text&gt;"),
    ]
    found = {r[0]: r[2] for r in rows(html_text.extract_text(spark.createDataFrame(table, "page_id long, url string, html string")))}
    assert found[1] == found[3] == "A & B\nFirst bold text here.\nSecond."
    assert found[2] == "Short." and found[4] == "No host" and found[5] == "" and found[7] == "plain <text>"
    assert found[6].startswith("open")
    assert rows(html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string"))) == []


def test_a_page_wrapper_with_an_unwanted_name_keeps_its_text():
    def text(page):
        return [b.text for b in html_text.text_blocks(page)]

    side = "<div class='sidebar'><p>Latest</p></div>"
    assert text(f"<div class='has-sidebar'><div><p>The whole story.</p></div>{side}</div>") == ["The whole story."]
    comments = "<div class='comment-list'><article><p>A comment longer than the story.</p></article></div>"
    assert text(f"<div class='content-sidebar-wrap'><main><p>Story.</p>{comments}</main>{side}</div>") == ["Story."]


def test_sections_named_by_their_subject_stay():
    def text(page):
        return [b.text for b in html_text.text_blocks(page)]

    links = "<div class='related'><a href='/1'>Another story</a> <a href='/2'>One more</a></div>"
    comments = "<div class='comments'><p>I like it</p></div>"
    page = f"<article><p>Story.</p><section class='related-work'><p>Others did it before.</p></section>{links}{comments}</article>"
    assert text(page) == ["Story.", "Others did it before."]


@pytest.mark.parametrize("part", ["<a ", "x <b y ", "<div>t", "</section><div>", "<div class='ads'>t", "<!-- ", "<p title='", "<section><i>"])
def test_broken_pages_take_time_in_proportion(part):
    started = time.process_time()
    html_text.text_at(html_text.text_blocks("<p>Text</p>" + part * (1_000_000 // len(part))), None)
    assert time.process_time() - started < 20


def test_sectioned_articles_are_whole(spark):
    parts = "".join(f"<section><h2>Part {k}</h2><p>{prose(40, k)}</p></section>" for k in range(4))
    pages = {
        1: f"<body><article><h1>Title</h1><p>{prose(30, 9)}</p>{parts}</article><div><p>Teaser</p></div></body>",
        2: f"<body><div class='post'><p>Title</p><ul><li>{prose(90, 8)}</ul></div><div><p>Teaser</p></div></body>",
    }
    table = [(i, f"https://{i}.example/", p) for i, p in pages.items()]
    found = {r[0]: r[2].split("\n") for r in rows(html_text.extract_text(spark.createDataFrame(table, "page_id long, url string, html string")))}
    assert found[1][0] == found[2][0] == "Title" and len(found[1]) == 10 and len(found[2]) == 2
    assert "Teaser" not in found[1] + found[2]


def test_segmentations(spark, odd, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segmentation.segment_documents(odd, model)
    assert [r.restored for r in found.collect()] == [True] * odd.count()
    assert rows(segmentation.segment_documents(empty, model)) == []


@pytest.mark.parametrize(
    ("module", "score", "label", "folds", "held"),
    [(toxicity, toxicity.toxicity_score, "toxic", 4, 2), (quality, quality.quality_score, "quality", 5, 0)],
)
def test_classifiers_on_held_out_documents(spark, odd, empty, module, score, label, folds, held):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(400):
        words = prose(60).split()
        marked = i % 3 == 0
        if marked and label == "toxic":  # invented insults
            for _ in range(4):
                words.insert(rng.randint(0, 60), rng.choice(["grobnik", "snarfel", "plimdor"]))
        if marked and label == "quality":
            words = [w.upper() + "!!" for w in words]
        texts.append((i, " ".join(words)))
        labels.append((i, int(marked)))
    table = documents(spark, texts)
    known = spark.createDataFrame([*labels, (7, None), (None, 1)], f"doc_id long, {label} int")
    model = module.fit(table, known)
    got = {r[0]: r[1] for r in rows(table.select("doc_id", score(model, table)))}
    test = [(got[i], y) for i, y in labels if zlib.crc32(str(i).encode()) % folds == held]
    assert sum((s >= 0.3) == y for s, y in test) / len(test) > 0.95
    assert all(0 <= r[0] <= 1 for r in rows(odd.select(score(model, odd))))
    nothing = module.fit(empty, known.where("false"))
    assert rows(empty.select(score(nothing, empty))) == []
