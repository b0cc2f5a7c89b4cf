"""Repeated strings, source divergence and filter interactions against plain Python.  All texts are made up."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from terrapix.llm import filter_audit, source_divergence, suffixes

SCHEMA = ("doc_id long, text string, lang string, source string, shard string, piece string, content string, part string, "
          "filter string, terms string, n string")


def _table(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, *["x"] * 7) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = [f"w{i}é" for i in range(150)] + ["The", "THE", "a$b", "日本語", "x1y"]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    shared, long = prose(60), prose(15_000)
    texts = [None, "", " \t\n", "x" * 99, "x" * 100, "x" * 110, "ab" * 300, prose(100) + shared + prose(30), shared, shared,
             shared + prose(20), prose(50) + shared[:150] + prose(10), long, long[500:9000] + prose(20) + long[300:2000], long,
             shared * 3, "y" * 2000, prose(300), prose(250), None]
    texts += [prose(9) + shared[i:i + 120 + i] + prose(9) for i in range(30)]
    return [(3 * i, t, (None, "en", "fr", "en")[i % 4], (None, "s1", "s2", "s3", "s1")[i % 5]) for i, t in enumerate(texts)]


def _without_repeats(rows):
    seen, found = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        spans = len(re.findall(b"\1+", gone))
        found[doc_id] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))
    return found


@pytest.mark.parametrize("frequent", [suffixes.FREQUENT, 5])
def test_repeated_strings_equal_a_search_of_all_windows(spark, rows, frequent):
    result = suffixes.remove_repeated_strings(_table(spark, rows), frequent=frequent)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in result.collect()}
    assert found == _without_repeats(rows)


def test_repeated_rows_and_missing_ids(spark, rows):
    text = rows[17][1]
    result = suffixes.remove_repeated_strings(_table(spark, [(1, text, "en", "s")] * 2 + [(None, text, "en", "s")])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in result) == [(1, 0), (1, len(text.encode()))]


def test_radix_passes_find_equal_windows():
    import numpy as np

    data = random.Random(1).randbytes(300) * 2 + b"z" * 150
    at = np.arange(len(data) - 99)
    window, group = suffixes.equal_windows(data, at, np.zeros(len(at), np.int64))
    places = defaultdict(set)
    for w, g in zip(window.tolist(), group.tolist()):
        places[g].add(w)
    expected = defaultdict(set)
    for p in at.tolist():
        expected[data[p:p + 100]].add(p)
    assert sorted(map(sorted, places.values())) == sorted(sorted(p) for p in expected.values() if len(p) > 1)


def _divergence(rows):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), {}
    for _, text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))

    def ranked(values):
        return enumerate(sorted(values, key=lambda v: (-v[1], v[0].encode())), 1)

    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for l, s in counts if l == lang]
        size = {s: sum(counts[lang, s][t] for t in kept) for s in sources}

        def share(n, total):
            return 1 + 10**9 * (n + 1) // (total + len(kept))

        for s in sources:
            own = {t: share(counts[lang, s][t], size[s]) for t in kept}
            pairs = []
            for other in set(sources) - {s}:
                q = {t: share(counts[lang, other][t], size[other]) for t in kept}
                pairs.append((other, sum((own[t] - q[t])**2 // q[t] for t in kept)))
            terms = []
            for t in kept:
                q = share(sum(counts[lang, o][t] for o in sources), sum(size.values()))
                if counts[lang, s][t] and own[t] > q:
                    terms.append((t, (own[t] - q)**2 // q))
            found |= {(lang, s, "pair", item): (value, i) for i, (item, value) in ranked(pairs)}
            found |= {(lang, s, "term", item): (value, i) for i, (item, value) in ranked(terms) if i <= 200}
    return found


def test_source_divergence_equals_exact_sums(spark, rows):
    rows = rows + [(900, "only here", "xx", "s1"), (901, None, "xx", "s2"), rows[17], rows[17]]
    result = source_divergence.source_divergence(_table(spark, rows)).collect()
    assert len(result) == len({r[:4] for r in result})
    assert {tuple(r)[:4]: (r["value"], r["rank"]) for r in result} == _divergence(rows)


def test_pair_sums_do_not_depend_on_the_size_of_a_block(spark, rows, monkeypatch):
    table = _table(spark, rows)
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 7)
    result = source_divergence.source_divergence(table).collect()
    assert {tuple(r)[:4]: (r["value"], r["rank"]) for r in result} == _divergence(rows)


def _interactions(rows, labels):
    first, failed = {}, {}
    for doc_id, text, lang, _ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text),
                  "E": first.setdefault(text, doc_id) < doc_id}
        failed[doc_id] = lang or "", {name for name, fails in checks.items() if fails}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    found = {}
    for part in {p for p, _ in failed.values()}:
        mine = {i: f for i, (p, f) in failed.items() if p == part}
        shapley, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in mine[i]}
                left -= removed
                shapley[name] += len(removed)
                fails = [f for f in mine.values() if name in f]
                steps.append(((part, "".join(order), step), name, (
                    len(left), len(removed), len(fails) - len(removed), fails.count({name}), len(removed & good), len(removed & toxic))))
        found |= {key: (*values, shapley[name]) for key, name, values in steps}
    return found


def test_filter_interactions_equal_a_replay_of_every_order(spark, rows):
    labels = [(r[0], i % 2, (i + 1) % 3 // 2) for i, r in enumerate(rows)] + [(7777, 1, 1), (3, None, None)]
    members, failing = filter_audit.failing_ids(_table(spark, rows))
    result = filter_audit.filter_interactions(members, failing, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in result.collect()} == _interactions(rows, labels)


def test_empty_tables(spark, rows):
    nothing = _table(spark, rows).where("doc_id < 0")
    assert suffixes.remove_repeated_strings(nothing).count() == 0
    assert source_divergence.source_divergence(nothing).count() == 0
    members, failing = filter_audit.failing_ids(nothing)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(members, failing, labels).count() == 0
