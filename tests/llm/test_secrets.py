"""Secret spans against Python's own regular expressions, and tests for randomness on made-up strings."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from wattlake.llm import secrets

FORMS = {
    "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}


def known_forms(text):
    found = []
    for i, (kind, (form, passes)) in enumerate(FORMS.items()):
        flags = re.ASCII | re.IGNORECASE if kind == "assign" else 0
        found += [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(form, text or "", flags)
                  if passes(m)]
    return ",".join(x[2] for x in sorted(found))


def test_known_forms_in_all_documents(spark, sf001, odd):
    for base in (sf001, odd):
        texts = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
        for row in secrets.secret_spans(spark, base).join(texts, "doc_id").collect():
            want = known_forms(row.text)
            assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
            assert (row.n_assign, row.n_access, row.n_hex) == tuple(want.count(k) for k in ("assign", "access", "hex"))
            assert set(filter(None, want.split(","))) <= set(row.spans.split(","))


# Made-up credentials, for this test only.
KEYS = ["pässword: 12345678", "😀 PassWord='abc.def-ghi' token = short token: 12345678", "AKIA" + "Z9" * 8,
        "api_key=token=abcdefgh", "ab" * 16 + "g" + "cd" * 20, "secret : \"x\" passwd=aaaaaaaa" * 3]


def test_made_up_keys_and_odd_rows(spark):
    schema = "doc_id long, text string, assign string, document int"
    rows = [(i, t, "x", 1) for i, t in enumerate([*KEYS, None, "", "many words " * 50000])] + [(None, KEYS[0], None, 1)]
    docs = spark.createDataFrame(rows, schema)
    got = secrets.find_secrets(spark, docs).collect()
    assert len(got) == len(rows)
    for row in got:
        text = rows[row.doc_id][1] if row.doc_id is not None else KEYS[0]
        spans = sorted((s.start, i, f"{k}:{s.start}:{s.end}") for i, k in enumerate(FORMS) for s in row[k])
        assert ",".join(s[2] for s in spans) == known_forms(text)
    clean = {r.doc_id: r for r in secrets.redact(docs).collect()}
    assert clean[1].text == "😀 [secret]' token = short [secret]" and clean[1].assign == "x"
    assert clean[6].text is None and clean[8].text == rows[8][1]
    empty = spark.createDataFrame([], schema)
    assert secrets.find_secrets(spark, empty).count() == secrets.redact(empty).count() == 0


def test_random_strings_pass_and_words_do_not(spark):
    rng = random.Random(3)
    words = ["internationalisation", "counterrevolutionaries", "the-quick-brown-fox-jumps-over", "a" * 40,
             "0123456789" * 4, "Donaudampfschifffahrtsgesellschaft", "src/main/resources/templates"]
    keys = ["".join(rng.choices(letters, k=n)) for n in (24, 40, 64) for letters in (
        string.hexdigits[:16].upper(), string.ascii_letters + string.digits + "+/") for _ in range(30)]
    docs = spark.createDataFrame([(i, f"some plain words stand before {s} and others follow it in the same line of text "
                                      "so that there is enough of it to compare with, as in any document")
                                  for i, s in enumerate(keys + words * 5)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(spark, docs).filter(F.size("random") > 0).collect()}
    assert len([i for i in found if i < len(keys)]) > 0.9 * len(keys)
    assert not [words[(i - len(keys)) % len(words)] for i in found if i >= len(keys)]
