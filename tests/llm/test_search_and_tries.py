"""Lexical search, conversation tries, personal data and components against
plain versions. All texts and numbers are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from seisflow.llm import components, lexical_search, personal_data
from seisflow.llm.prefix_trie import prefix_trie

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, score double, rank int, item string"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _plain_search(documents, items, top):
    found = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in documents]
    found = [(i, c) for i, c in found if c]
    n, length = len(found), sum(sum(c.values()) for _, c in found)
    held_by = Counter(t for _, c in found for t in c)
    out = set()
    for item, text in items:
        scores = Counter()
        for term in TERM.findall((text or "").translate(LOWER)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held_by[term] + 1)))
            for doc_id, c in found:
                m = 75 + (25 * sum(c.values()) * n) // length
                scores[doc_id] += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block_items", [5000, 3])
def test_search_equals_scoring_everything(spark, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    rng = random.Random(1)
    words = [f"w{k}" for k in range(40)] + ["Éa", "éa", "KK", "İx", "a-b", "x_1"]
    weights = [1 / (k + 1) for k in range(len(words))]
    documents = [(k, " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))) for k in range(700)]
    documents += [(1000 + k, documents[5][1]) for k in range(40)] + [(2000, None), (2001, "w1 " * 50_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for k in range(8)]
    items += [(90, None), (91, "unknown"), (92, documents[5][1]), (92, documents[5][1])]
    frame = spark.createDataFrame([(i, t, 0.5, 1, "x") for i, t in documents], DOCUMENTS).repartition(3)
    found = _rows(lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), top=7))
    assert len(found) == len(set(found)) and set(found) == _plain_search(documents, items[:-1], 7)


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert _rows(lexical_search.search(none, one)) == []
    assert _rows(lexical_search.search(spark.createDataFrame([(1, "a", 0.1, 1, "x")], DOCUMENTS), one.where("item_id = 2"))) == []


def _plain_trie(rows, members):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {c: [t[2:] for t in sorted(turns.get(c, []))] for c in sorted({*turns, *members})}
    nodes, children = defaultdict(list), Counter()
    for conv, own in found.items():
        for depth in range(len(own) + 1):
            nodes[tuple(own[:depth])].append(conv)
    children.update(node[:-1] for node in nodes if node)
    leaves, saved = Counter(), Counter()
    for node, held in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(held) - 1) * words
            leaves[node[:depth]] += node not in children
    return {
        (
            held[0], len(node), nodes[node[:-1]][0] if node else None, len(held), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in held if len(found[c]) == len(node)).encode()).hexdigest(),
        )
        for node, held in nodes.items()
    }


def test_trie_equals_one_built_in_memory(spark):
    rng = random.Random(2)
    texts = ["", "yes", " no  more\n", "tell me\tall", None]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(texts)) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", "the same") for c in range(100, 1400) for t in (1, 2)]  # one end for many conversations
    rows += [(70, k, "user", f"turn {k % 900}") for k in range(3000)]  # a conversation longer than a range
    rows += [(80, None, "user", "first"), (80, 1, "user", "a"), (80, 1, "user", "a"), (None, 1, "user", "lost")]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, node string")
    members = spark.createDataFrame([(c,) for c in (3, 5000, 5001, None)], "conv_id long")
    found = _rows(prefix_trie(df.repartition(4), members))
    assert len(found) == len(set(found))
    # The long conversation would take a plain version too long above its first turns.
    plain = _plain_trie([r for r in rows if r[0] != 70 or r[1] < 3], {3, 5000, 5001})
    short = {r for r in plain if r[0] != 70 and r[1] > 0}
    assert {r for r in found if r[0] != 70 and r[1] > 0} == short
    root = next(r for r in found if r[1] == 0)
    expected = next(r for r in plain if r[1] == 0)
    assert root == expected
    long = sorted((r for r in found if r[0] == 70), key=lambda r: r[1])
    assert [r[1:7] for r in long[-3:]] == [(d, 70, 1, int(d < 3000), 1, 0) for d in (2998, 2999, 3000)]
    assert len(long) == 3000


def test_trie_of_nothing(spark):
    assert _rows(prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))) == []


BASE = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and personal_data.luhn_valid(d)),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_certain_kinds_equal_their_plain_patterns():
    rng = random.Random(4)
    for _ in range(20_000):
        letters = rng.choice(["a@.b-_ 1", "12345. ", "0123456789 -", "+12 ().-3", "a1+@. -0é"])
        text = "".join(rng.choices(letters, k=rng.randint(0, 45)))
        plain = [(k, *m.span()) for k, (p, valid) in BASE.items() for m in p.finditer(text) if valid(m[0])]
        assert [s[:3] for s in personal_data.find_spans(text) if s.kind in BASE] == plain, text


def test_validators_and_context():
    assert personal_data.luhn_valid("4539578763621486") and not personal_data.luhn_valid("4539578763621487")
    assert personal_data.mod97_valid("DE89370400440532013000") and not personal_data.mod97_valid("DE88370400440532013000")
    kinds = [s.kind for s in personal_data.find_spans("pay DE89 3704 0044 0532 0130 00 NOW, call 555-123-4567")]
    assert kinds == ["account", "local_phone"]
    assert personal_data.find_spans("part number 555-123-4567 of the list") == []
    text = "Mail a.b@mail.example or +1 (555) 123-4567."
    assert personal_data.masked(text, personal_data.find_spans(text)) == "Mail [email] or [phone]."


@pytest.mark.parametrize("text", ["a" * 500_000, "1" * 500_000, "1 " * 200_000, "a@" * 200_000, "AB12 " * 100_000])
def test_long_runs_take_time_in_proportion(text):
    assert all(s.kind in personal_data.KINDS for s in personal_data.find_spans(text))


def test_personal_data_columns(spark):
    texts = [(1, None), (2, ""), (3, "write to x@y.example"), (3, "write to x@y.example"), (None, "10.0.0.1")]
    df = spark.createDataFrame([(i, t, 0.5, 1, "x") for i, t in texts], DOCUMENTS)
    found = df.select("doc_id", personal_data.personal_data("text").alias("found")).collect()
    assert [[tuple(s)[:3] for s in r.found] for r in found] == [[], [], [("email", 9, 20)], [("email", 9, 20)], [("ip", 0, 8)]]
    hidden = personal_data.mask_personal_data(df).collect()
    assert [r.text for r in hidden] == [None, "", "write to [email]", "write to [email]", "[ip]"]
    assert hidden[2].item == "x"


def test_a_long_chain_is_connected_in_few_passes(spark, monkeypatch):
    ids = list(range(1000))
    random.Random(6).shuffle(ids)
    links = [(a, b) for a, b in zip(ids, ids[1:])] + [(2001, 2000), (2001, 2001), (2002, 2001)]
    steps, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: steps.append(name) or stored(df, name))
    found = dict(_rows(components.connected_components(spark.createDataFrame(links, "a long, b long"))))
    assert found == dict.fromkeys(ids, 0) | dict.fromkeys((2000, 2001, 2002), 2000)
    assert len(steps) <= 2 * 20
    assert _rows(components.connected_components(spark.createDataFrame([], "a long, b long"))) == []
