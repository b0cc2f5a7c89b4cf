"""Operators on documents against plain Python versions, over small rows with odd cases.  All texts are made up."""

import hashlib
import random
import re
import textwrap
import zlib

import pytest

from terrapix.llm import decontamination, language, licenses, packing, phrases, quality_rules, sanitise, simhash
from terrapix.llm.token_files import read_token_files, write_token_files
from terrapix.llm.tokens import default_vocabulary
from terrapix.session import scratch_folder

SCHEMA = "doc_id long, text string, lang string, shard string, spans string, fingerprint string, row string, _id string"
WORD = r"[^\x20\x09-\x0D]+"


def _texts():
    rnd = random.Random(3)
    vocabulary = ["the", "of", "and", "été", "naïve", "straße", "x1", "end."] + [f"w{i}" for i in range(300)]
    def prose(n):
        return " ".join(rnd.choice(vocabulary) for _ in range(n))

    shared, long = prose(60), prose(30_000)
    return [None, "", " \t\n ", "short", "12345 !!!", prose(200), prose(80) + "\n" + shared + "\n" + prose(20),
            shared + " " + prose(90), prose(13), shared, shared, long, prose(5) + " " + long[:9000],
            "a b c " * 40, "same line\n" * 30 + prose(40), "日本語 のテスト。 émile  nbsp", "<|endoftext|> Don't STOP it's"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", "s", "f", "r", "i") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def _tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_vocabulary())


def test_token_ids_do_not_depend_on_words_seen_before():
    from tokenizers import Tokenizer

    from terrapix.llm.tokens import WordEncoder, read_vocabulary

    encoder, library = WordEncoder(read_vocabulary(default_vocabulary()), 2000), Tokenizer.from_file(default_vocabulary())
    rnd = random.Random(1)
    parts = ["yes", "no", "été", "x1", "3", "日本", "²", "I'm", "'s", "İ", "ﬁ", "e\u0301", "<|endoftext|>", "<|endoftext", *"“”…€–—.,;:!?'\"()%&|<>-_«»°\u00a0\u3000"]
    for _ in range(5000):
        text = " ".join("".join(rnd.choice(parts) for _ in range(rnd.randint(1, 5))) for _ in range(2))
        assert list(memoryview(encoder.encode(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids, text


def test_texts_encoded_together_have_the_library_ids():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from terrapix.llm.tokens import WordEncoder, read_vocabulary, text_groups

    encoder, library = WordEncoder(read_vocabulary(default_vocabulary()), 2000), Tokenizer.from_file(default_vocabulary())
    rnd = random.Random(2)
    parts = ["Yes", "no", "É", "été", "ß", "÷", "x1", "3", "日本", "²", "I'm", "'s", "İ", "\u212a", "e\u0301", "\u0338", "<|endoftext|>",
             "<|", " ", "\n", "\x1c", "\x85", *"“”…€.,;:!?'\"()%&|<>-_«°\u00a0"]
    texts = [None, "", " \t ", *("".join(rnd.choice(parts) for _ in range(rnd.randint(1, 12))) for _ in range(5000)), "long " * 400, None]
    rows = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    groups = list(text_groups([rows.slice(0, 0), rows.slice(0, 7), rows.slice(7)], 1000))
    assert [i for g in groups for i in g.column(0).to_pylist()] == list(range(len(texts)))
    assert all(sum(len((t or "").encode()) for t in g.column(1).to_pylist()[:-1]) < 1000 for g in groups)
    found = [ids for g in groups for ids in encoder.encode_all(g.column(1))]
    for text, ids in zip(texts, found):
        assert list(memoryview(ids).cast("I")) == library.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_look_up_a_word_once_for_many_texts(monkeypatch):
    """Tokenising costs per distinct word: not per occurrence, nor per sign that follows the word."""
    import pyarrow as pa
    from pyspark import TaskContext

    from terrapix.llm import token_files, tokens

    looked_up = []

    class Counting(tokens.WordEncoder):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    vocabulary = tokens.read_vocabulary(default_vocabulary())
    monkeypatch.setattr(token_files, "worker_encoder", Counting)
    monkeypatch.setattr(TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    rows = pa.record_batch([pa.array(range(500)), pa.array(["Alpha beta, beta. gamma"] * 500)], names=["doc_id", "text"])
    staged = list(token_files._tokenise(vocabulary, 2)([rows.slice(0, 250), rows.slice(250)]))
    assert sum(len(b.column("doc_ids")[0]) for b in staged) == 500
    assert len(looked_up) < 20


def test_token_files_hold_the_library_ids(spark, docs, texts, nothing):
    folder, tokenizer, start = scratch_folder(spark, "test-token-files"), _tokenizer(), 0
    write_token_files(docs, folder, default_vocabulary())
    rows = {r["doc_id"]: r for r in read_token_files(spark, folder).collect()}
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(ids))
        assert rows[i]["ids"] == b"".join(t.to_bytes(4, "little") for t in ids)
        start += len(ids)
    empty = scratch_folder(spark, "test-token-files")
    assert write_token_files(nothing, empty, default_vocabulary()) == 0


def test_packing_keeps_every_id_once_in_full_sequences(docs, texts, nothing):
    tokenizer, sequences, pieces = _tokenizer(), {}, {}
    for r in packing.pack_documents(docs, default_vocabulary()).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = b"".join(t.to_bytes(4, "little") for t in ids[at:at + r["length"]])
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    padding = total = 0
    for parts in sequences.values():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert 0 < size <= 2048
        total += size
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding < 0.02 * total
    assert packing.pack_documents(nothing, default_vocabulary()).count() == 0


def test_cuts_are_the_cheapest():
    rnd = random.Random(5)
    for _ in range(50):
        positions = sorted({10, 20, 30, 40, 45, *rnd.sample(range(1, 44), 12)})
        penalties = [rnd.choice([0, 2, 7]) for _ in positions]
        cost = {0: 0}
        for at, penalty in zip(positions, penalties):
            cost[at] = min(c + 15 - (at - i) + penalty for i, c in cost.items() if at - i <= 15)
        cuts = packing.choose_cuts(positions, penalties, capacity=15)
        found = sum(15 - (b - a) + penalties[positions.index(b)] for a, b in zip([0] + cuts, cuts))
        assert found == cost[45]


def test_repeated_phrases_match_plain_search(docs, texts, nothing):
    words, first = {i: re.findall(WORD, t or "") for i, t in texts.items()}, {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r["doc_id"]: r for r in phrases.remove_repeated_phrases(docs, shard_bytes=20_000).collect()}
    assert len(got) == len(texts)
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone[k:k + 13] = [True] * 13
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), sum(gone))
        assert got[i]["kept"] == " ".join(x for x, g in zip(w, gone) if not g)
    assert phrases.remove_repeated_phrases(nothing).count() == 0


def test_contamination_matches_plain_search(spark, docs, texts, nothing):
    items = {1: " ".join((texts[5]).split()[40:70]).upper(), 2: "Short", 3: "", 4: None, 5: texts[9], 6: "same line"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    got = {r["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for item, t in items.items():
            v = words(t)
            for window in [v[k:k + 13] for k in range(max(1, len(v) - 12))] if v else []:
                for k in range(len(w) - len(window) + 1):
                    if w[k:k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["items"])) == (len(w), len(hit), found), i
        assert got[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert decontamination.find_contamination(docs, benchmark.where("item_id < 0")).where("contaminated").count() == 0
    assert decontamination.find_contamination(nothing, benchmark).count() == 0


def test_near_duplicate_links_match_all_pairs(spark, docs, nothing):
    rnd = random.Random(9)
    centre = rnd.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(7))) for _ in range(300)}
    values = sorted(values | {rnd.getrandbits(64) for _ in range(100)} | {0})
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long, node long"))

    def roots(edges):
        parent = list(range(len(values)))

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in edges:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
        return [find(i) for i in range(len(values))]

    near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    assert roots([(r["u"], r["v"]) for r in links.collect()]) == roots(near)
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[10] == groups[9] == 9 and groups[1] == groups[2] == 0
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_quality_counts_match_plain_python(docs, texts, nothing):
    for r in quality_rules.apply_quality_rules(docs).collect():
        text = texts[r["doc_id"]] or ""
        w, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        threes = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(3)} if len(w) < 5000 else None
        assert (r["n_words"], r["word_chars"]) == (len(w), sum(map(len, w)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        if covered is not None:
            assert r["n_repeat_words"] == len(covered)
            assert r["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert r["kept"] == (not r["base_failed"] and not r["broken_rules"])
    assert quality_rules.apply_quality_rules(nothing).count() == 0


def test_licences_are_found_in_any_spelling(spark, nothing):
    mit = dict(licenses.LICENSE_TEXTS[:1])["MIT"]
    rows = [(1, "Copyright (c) 2020 Somebody\n" + mit.upper().replace(",", " ;")), (2, "Prose.\nreleased under the MIT licence\nMore."),
            (3, None), (4, ""), (5, mit[:200])]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark))
    got = {r["doc_id"]: (r["license_id"], r["line_licenses"]) for r in found.collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licenses.scan_licenses(nothing, licenses.known_licenses(spark)).count() == 0


def test_known_licences_match_however_their_lines_break(spark):
    """The copyright holder is made up."""
    known = licenses.known_licenses(spark)
    notice, rows, expected = "Copyright (c) 2020 Somebody", [], []
    for name, text in licenses.LICENSE_TEXTS:
        paragraphs = [" ".join(p.split()) for p in text.strip().split("\n\n")]
        wrapped = ["\n\n".join(textwrap.fill(p, width) for p in paragraphs) for width in (60, 72, 78, 79, 80, 100)]
        for form in (*wrapped, "\n\n".join(paragraphs), " ".join(paragraphs)):
            for whole in (form, f"{notice}\n\n{form}", f"Copyright Somebody\n\n{form}"):
                rows.append((len(rows), whole))
                expected.append(name)
    rows.append((len(rows), f"MIT License {notice} " + " ".join(licenses.LICENSE_TEXTS[0][1].split())))
    expected.append("MIT")
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert [r["license_id"] for r in sorted(found, key=lambda r: r["doc_id"])] == expected


def test_entire_licences_are_known(spark, tmp_path):
    """Whole texts as published and on one line; the holder and the house licence are made up."""
    texts = licenses.entire_licenses()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0", "Unlicense"} <= {n for n, _ in texts}
    expected = [name for name, _ in texts for _ in range(2)]
    rows = [(i, form) for i, form in enumerate(f for _, text in texts for f in (text, " ".join(text.split())))]
    bsd = dict(texts[::-1])["BSD-3-Clause"].replace("the copyright holder nor", "Somebody Inc. nor")
    rows += [(len(rows), "Copyright 2020 Somebody Inc.\nAll rights reserved.\n\n" + bsd), (len(rows) + 1, "House licence: ask first.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("House", "House License - ask first")], "license_id string, text string").write.parquet(
        f"{tmp_path}/house.parquet")
    for further, last in ((None, None), ("house", "House")):
        found = licenses.document_licenses(spark, str(tmp_path), further).collect()
        assert [r["license_id"] for r in sorted(found, key=lambda r: r["doc_id"])] == [*expected, "BSD-3-Clause", last]


def test_languages_of_held_out_texts(spark, nothing):
    """Three made-up languages with syllables of their own."""
    rnd, syllables = random.Random(1), {"aa": ["tho", "ing", "wer"], "bb": ["ñor", "illa", "ado"], "cc": ["sch", "ung", "äb"]}
    rows = [(i, " ".join("".join(rnd.choices(syllables[l], k=3)) for _ in range(40)), l)
            for i, l in enumerate(rnd.choices(sorted(syllables), k=240))]
    df = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    network = language.train_network(df.where(~language.held_out()))
    got = {r["doc_id"]: r for r in language.identify_languages(df, network).collect()}
    out = [r["doc_id"] for r in df.where(language.held_out()).where("doc_id < 900").collect()]
    assert sum(got[i]["lang_pred"] == rows[i][2] for i in out) >= 0.95 * len(out) > 0
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"} and all(0 <= r["score"] <= 1 for r in got.values())
    assert language.train_network(nothing) is None and language.identify_languages(nothing, None).count() == 0


def test_rare_languages_are_learnt_from_whole_texts(spark):
    """Made-up texts: one language has 3 of 6,000, and words differ between the beginnings and the ends of texts."""
    rows = [(i, "start " * 600 + "end " * 1200, "aa" if i % 2000 else "bb") for i in range(6000)] + [(-1, "", "cc"), (-2, None, "cc")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.sample_passages(df, 200).collect()
    assert sum(r["lang"] == "aa" for r in found) == 100 and sum(r["lang"] == "bb" for r in found) == 3 and len(found) == 103
    assert all(len(r["text"]) == language.PASSAGE_CHARACTERS for r in found)
    assert any("start" in r["text"] for r in found) and any("start" not in r["text"] for r in found)


def test_personal_data_is_found_and_replaced(spark, nothing):
    """Addresses, numbers and names are invented."""
    near = [(i, f"note {chr(97 + i) * 5} contact Zanzibari office zoe@mail.example today {chr(98 + i) * 6}") for i in range(4)]
    rows = near + [(10, "ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, call +44 20 7946 0958 é a@b.co%c@d.org"), (11, None),
                   (12, ""), (13, "today we contact the office"), (14, "1" * 30_000 + " " + "a." * 5_000), (15, "contact office today")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _spans string")
    spans = {r["doc_id"]: r["s"] for r in sanitise.private_spans(df).select(
        "doc_id", sanitise.span_list("spans").alias("s")).collect()}
    assert spans[10] == "ip:18:27,card:34:53,phone:60:76,email:79:85,email:85:93"
    assert "email" in spans[0] and "remove" in spans[0] and spans[13] == spans[15] == spans[11] == spans[14] == ""
    clean = {r["doc_id"]: r["text"] for r in sanitise.sanitise_documents(df).collect()}
    assert clean[10] == "ip 10.0.0.256 and [IP], card [CARD], call [PHONE] é [EMAIL][EMAIL]"
    assert "Zanzibari" not in clean[1] and "zoe" not in clean[1] and clean[11] is None and clean[13] == rows[7][1]
    assert sanitise.sanitise_documents(nothing).count() == 0


def test_disclosing_names_are_masked_in_the_whole_text(spark):
    """An invented contact block, word for word in different texts, with the name again far from it."""
    block = "Please write to Zanzibari at zoe@mail.example for details"
    far = "word " * 40
    rows = [(i, f"{chr(97 + i) * 5} {far}{block} {far}Later ZANZIBARI agreed, and Zanzibari left") for i in range(4)]
    rows += [(10 + i, f"Please write at length for details to {chr(97 + i) * 6}") for i in range(30)]
    clean = {r["doc_id"]: r["text"] for r in sanitise.sanitise_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("zanzibari" not in clean[i].lower() and "[EMAIL]" in clean[i] and "agreed" in rows[i][1] for i in range(4))
    assert all(clean[i] == text for i, text in rows[4:])


def test_digest_of_no_spans_is_that_of_nothing(spark):
    df = spark.createDataFrame([(1, "plain")], "doc_id long, text string")
    row = sanitise.private_spans(df).select(sanitise.span_list("spans").alias("s")).first()
    assert hashlib.sha256(row["s"].encode()).hexdigest() == hashlib.sha256(b"").hexdigest()
