"""Quality measures, personal data, languages and web archives on small invented rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from splitscope.llm.language_id import identify_languages
from splitscope.llm.personal_data import build_anchors, find_personal_data, passes_luhn, personal_data
from splitscope.llm.quality_rules import Rule, keep_good, order_rules, quality_report
from splitscope.llm.warc import payload_digest, read_archives, write_archives

# Invented texts with damaged, repeated and odd parts.
TEXTS = [None, "", " \n\t", "a b c a b c", "x y\nx y\n\n x y", "# * | <b> ok", "é ü ñ " * 30, "a a a a a", "one\rtwo\x0bthree\x0cfour",
         " ".join(f"word{i}" for i in range(80)), "buy now cheap " * 40, " ".join(f"LOUD{i}!!" for i in range(80))]


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_quality(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'clash' n_words")
    rows = {r.doc_id: tuple(r)[1:] for r in quality_report(docs).collect()}
    assert {i: row[:6] for i, row in rows.items()} == {i: measures(t) for i, t in enumerate(TEXTS)}
    kept = {i for i, row in rows.items() if row[6]}
    assert kept == {9} == {r.doc_id for r in keep_good(docs).collect()}
    assert quality_report(docs.limit(0)).count() == 0


def test_rules_run_in_order_of_worth(spark):
    """A rule that hashes every text a thousand times and rejects nothing comes last, a cheap strict one first."""
    docs = spark.createDataFrame([(i, f"text {i} " * 50) for i in range(300)], "doc_id long, text string")

    def slow(text):
        return F.aggregate(F.sequence(F.lit(1), F.lit(1000)), F.lit(0).cast("long"), lambda total, i: F.xxhash64(text, total)) == 0

    rules = [Rule("slow", slow), Rule("never", lambda text: F.length(text) < 0), Rule("strict", lambda text: F.length(text) > 400)]
    orders = [[rule.name for rule in order_rules(docs, rules)] for _ in range(2)]
    assert orders == [["strict", "never", "slow"]] * 2


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 16 <= len(d) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 8 <= len(d) <= 15),
}
PARTS = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "192.168.0.1", "4111 1111 1111 1111", "+49 30 1234567", "me@x.org", "é", "(", ":"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_anchors_find_what_patterns_find(text):
    found = find_personal_data(text, build_anchors())
    for kind, (pattern, valid) in PATTERNS.items():
        spans = [m.span() for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert found[kind] == spans, kind


def test_columns_of_personal_data(spark):
    # Invented addresses and numbers, with characters beyond 16 bits before them.
    texts = [None, "", "🙂 me@x.org or +49 30 1234567, not 300.1.1.1", "10.0.0.1 " * 3, "4111 1111 1111 1111", "x " * 50_000 + "a@b.c"]
    docs = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id long, text string").selectExpr("*", "'clash' spans")
    rows = personal_data(docs).collect()
    assert len(rows) == len(texts) + 1 and personal_data(docs.limit(0)).count() == 0
    for row in rows:
        text, spans, counts = texts[row.doc_id] or "", [], []
        for kind, (pattern, valid) in PATTERNS.items():
            found = [m.span() for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]
            counts.append(len(found))
            spans += [f"{kind}:{a}:{b}" for a, b in found]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) or not spans


def test_added_kinds():
    # Invented credentials and account numbers.
    text = "see https://joe:secret@db.example.com:99/x, IBAN: DE89 3704 0044 0532 0130 00, IBAN DE00 3704 0044 0532 0130 00, SSN 123-45-6789"
    found = find_personal_data(text, build_anchors())
    assert [text[a:b] for a, b in found["login_url"]] == ["https://joe:secret@db.example.com:99"]
    assert [text[a:b] for a, b in found["iban"]] == ["DE89 3704 0044 0532 0130 00"]
    assert [text[a:b] for a, b in found["ssn"]] == ["123-45-6789"]


@pytest.mark.parametrize("after", ["", " BIC COBADEFFXXX", " EUR 50", " 12 345", " BIC: X", ", due", " COBADEFFXXX 2024 INVOICE 12345 67890"])
@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "GB29 NWBK 6016 1331 9268 19"])
def test_account_numbers_end_before_what_follows(account, after):
    # Account numbers from public examples, in invented invoice lines.
    text = f"Pay to IBAN {account}{after}"
    assert [text[a:b] for a, b in find_personal_data(text, build_anchors())["iban"]] == [account]


def test_languages(spark):
    sentences = {"en": "the weather that they thought about was there with them", "de": "das wetter und der schnee sind nicht immer schlecht",
                 "fr": "le temps est beau et nous sommes dans les rues", "es": "el tiempo está bueno y los niños que juegan", "fi": "sää on kaunis ja me olemme täällä"}
    rows = [(i, " ".join(s.split()[i % 4 :]), lang) for lang, s in sentences.items() for i in range(hash_start(lang), hash_start(lang) + 25)]
    rows += [(9000, None, "en"), (9001, "123 !?", None), (None, "the weather", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, text, lang in rows if i and i < 9000)
    assert found[9000].lang_pred == found[9001].lang_pred == "und" and found[None].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", docs.lang.substr(99, 1)).where("false")).collect()} == set()


def hash_start(lang: str) -> int:
    return 100 * (1 + ["en", "de", "fr", "es", "fi"].index(lang))


@pytest.mark.parametrize("range_bytes", [64, 1000, 1 << 20])
def test_archives_give_back_every_page(spark, tmp_path, range_bytes):
    html = ["<p>é</p>" * 50, "", None, "<p>é</p>" * 50, "x" * 5000, "\r\n\r\nWARC/1.1\r\n\r\n", ""]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x.org/{i} ü", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    found = {r.page_id: r for r in read_archives(write_archives(pages, folder), folder, range_bytes).collect()}
    refers = {2: 1, 3: 0, 6: 1}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        r, payload = found[i], (h or "").encode()
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), payload_digest(payload), refers.get(i))
        assert r.html == (None if i in refers else payload.decode())
    assert read_archives(write_archives(pages.limit(0), f"{folder}-2"), f"{folder}-2").count() == 0
