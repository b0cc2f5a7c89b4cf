"""Web archives, damaged on purpose, and the corpus pipeline over a small table."""

import base64
import gzip
import hashlib
import os

import corpus_pipeline
from terrapix.llm import warc
from terrapix.session import scratch_folder
from tests.conftest import data_dir


def test_archives_round_trip(spark):
    """Made-up pages: long and short repeats, an empty and a missing one."""
    long = "<p>é</p>" * 40
    pages = {5: long, 2: long, 9: long, 3: "tiny", 4: "tiny", 6: None, 7: "", 8: long + "WARC/1.1\r\n"}
    df = spark.createDataFrame([(i, f"http://a.example/ {i}\n", h, "x") for i, h in pages.items()],
                               "page_id long, url string, html string, digest string")
    folder = scratch_folder(spark, "test-archives")
    warc.write_archives(df, folder)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert set(got) == set(pages) and all(r["problem"] is None for r in got.values())
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i]["refers_to"] == (2 if i in (5, 9) else None)
        assert got[i]["payload"] == (None if i in (5, 9) else payload)
    assert warc.write_archives(df.where("page_id < 0"), scratch_folder(spark, "test-archives")) == 0


def test_reader_goes_on_after_damage():
    """Three records; the middle one is damaged on purpose in different ways."""
    for packed in (True, False):
        records = [warc.format_record(i, None, b"page %d" % i * 50, hashlib.sha256(b"page %d" % i * 50).hexdigest(), None)
                   for i in range(3)]
        parts = [gzip.compress(r) if packed else r for r in records]
        for middle in (parts[1][:len(parts[1]) // 2], parts[1][:-20] + b"\x00" * 20, parts[1][:-40] + b"#" + parts[1][-39:]):
            found = list(warc.salvage_records(parts[0] + middle + parts[2]))
            assert [r["page_id"] for _, _, _, r in found if r] in ([0, 2], [0, 1, 2])
            gaps = [(at, size) for at, size, problem, _ in found if problem]
            assert gaps == [(len(parts[0]), len(middle))] or not gaps and len(found) == 3
        assert sum(size for _, size, _, _ in warc.salvage_records(b"junk" + parts[0])) == 4 + len(parts[0])


def test_members_with_several_records_are_read_to_their_end():
    """Made-up records in one gzip member; in the second member the middle one is damaged on purpose."""
    records = [warc.format_record(i, None, b"page %d" % i * 50, hashlib.sha256(b"page %d" % i * 50).hexdigest(), None)
               for i in range(6)]
    whole, holed = gzip.compress(b"".join(records[:3])), gzip.compress(records[3] + records[4].replace(b"page 4p", b"page 5p") + records[5])
    found = list(warc.salvage_records(whole + holed + gzip.compress(b"no record")))
    assert [r and r["page_id"] for _, _, _, r in found] == [0, 1, 2, 3, None, 5, None]
    assert [at for at, _, _, _ in found] == [0] * 3 + [len(whole)] * 3 + [len(whole + holed)]
    assert found[4][2] == "payload digest does not fit" and sum(size for _, size, _, _ in found) == len(whole + holed) + len(gzip.compress(b"no record"))


def test_archives_of_other_tools_are_read():
    """Invented records with other digests, and with content that has no HTTP header."""
    def record(kind, content_type, block, digest):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Type: {content_type}\r\n"
                f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    page, http = b"<p>one</p>\r\n\r\ntwo", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    sha1 = hashlib.sha1(page).digest()
    good = ["sha1:" + base64.b32encode(sha1).decode(), "sha1:" + sha1.hex().upper(), "md5:" + hashlib.md5(page).hexdigest(),
            "sha256:" + base64.b32encode(hashlib.sha256(page).digest()).decode(), "blake9:abc", "sha256:" + hashlib.sha256(page).hexdigest()]
    data = b"".join(record("response", "application/http; msgtype=response", http + page, d) for d in good)
    data += record("conversion", "text/plain", page, good[0]) + record("resource", "text/html", b"no blank line", "sha1:x")
    found = list(warc.salvage_records(data))
    assert [(p, r and r["payload"]) for _, _, p, r in found] == [(None, page)] * 7 + [(None, b"no blank line")]
    damaged = record("response", "application/http", http + page[::-1], good[0])
    assert [p for _, _, p, _ in warc.salvage_records(damaged)] == ["payload digest does not fit"]


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    root = data_dir("odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, root)
        path = scratch_folder(spark, "test-stage")
        result.write.parquet(path)
        before, kept = kept.count(), spark.read.parquet(path)
        assert kept.columns == docs.columns and 0.7 * before < kept.count() <= before
    assert kept.where("text IS NULL").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, root)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_documents_without_language_labels_are_kept(spark):
    rows = [(1, "Plain words", None), (2, "été", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 2]


def test_rows_with_one_id_are_judged_by_themselves(spark):
    """Made-up rows: a repeated row, good and bad texts under one id, and missing ids."""
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"thing{i * 7}" for i in range(60))
    rows = [(1, text, "en", 0), (1, text, "en", 0), (2, other, "en", 1), (2, None, "en", 2), (None, "quite another text", None, 3), (None, "5", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _doc_id int")
    spoken = corpus_pipeline.identify_language(spark, docs, "")
    assert spoken.columns == docs.columns
    assert sorted(r["_doc_id"] for r in spoken.collect()) == [0, 0, 1, 3]
    single = corpus_pipeline.remove_near_duplicates(spark, spoken, "").collect()
    assert sorted((r["_doc_id"], r["doc_id"]) for r in single) == [(0, 1), (1, 2), (3, None)]
