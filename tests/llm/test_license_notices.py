"""Licence notices against a plain search, line by line."""

import random
import re

from terrapix.llm.license_notices import LICENSE_PHRASES, find_license_notices, license_scan
from tests.conftest import data_dir


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_search(rows):
    found = {}
    for doc_id, text in rows:
        for number, line in enumerate(re.split("\r\n|\r|\n", text or ""), 1):
            line = lower(" ".join(re.split(r"\s+", line)))
            for name, phrases in LICENSE_PHRASES.items():
                for phrase in map(lower, phrases):
                    places = [i for i in range(len(line)) if line.startswith(phrase, i)]
                    if any(not (line[i - 1:i].isalpha() or line[i - 1:i].isdecimal() or line[i + len(phrase):][:1].isalpha()
                                or line[i + len(phrase):][:1].isdecimal()) for i in places):
                        found.setdefault((doc_id, name), []).append(number)
                        break
    return {key: (len(lines), lines[0]) for key, lines in found.items()}


def result(df):
    rows = df.collect()
    got = {(r["doc_id"], r["license"]): (r["lines"], r["first_line"]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_notices_equal_a_plain_search(spark):
    """Made-up lines around real licence names."""
    rng = random.Random(3)
    parts = ["MIT License", "mit\t license", "MIT License", "MIT\nLicense", "é", "x", "٣", "7", " ", ", ", "\n", "\r\n", "\r", "\n\n", "½", "_",
             "apache  license, version 2.0", "Apache License, Version 2x0", "GNU General Public License, version 3", "CC BY-NC 4.0",
             "cc by-nc 4.01", "MİT License", "LICENSE"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(1200)] + [(1200, None), (1201, "\n\n" * 5000 + "MIT License")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    want = plain_search(rows)
    assert len(want) > 200 and want[1201, "MIT"] == (1, 10001)
    assert result(find_license_notices(docs)) == want
    assert result(find_license_notices(docs.where("doc_id < 0"))) == result(find_license_notices(docs, {})) == {}


def test_notices_of_all_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text").collect()
    want = plain_search(docs)
    assert want and result(license_scan(spark, data_dir("sf0.01"))) == want
