"""Secrets, toxicity values, pseudonyms and archives against plain definitions on many small inputs."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tradewind.llm import archives, pseudonyms, secrets, toxicity
from tradewind.session import fresh_path


def test_spans_of_known_forms_equal_a_plain_search(spark):
    # All credentials here are made up for the test.
    pick = random.Random(1)
    pieces = ["password", "PASSWD", "secret", "Token", "api_key", "ApiKey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAQQ12QQ12QQ12", "0123456789abcdef", "deadbeef" * 4, "abc123xyz", "a/b+c=", "é", "日", "\n", "-", "."]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randrange(1, 40))) for _ in range(400)]
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        spans = [(m.start(), at, kind, m.end()) for at, (kind, (form, fits)) in enumerate(forms.items()) for m in re.finditer(form, texts[row.doc_id]) if fits(m)]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == kind for s in spans) for kind in forms]


def test_values_of_many_words_equal_the_sums_over_their_subsequences():
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abcdé日") for _ in range(pick.randrange(2, 12)))
    weights = {key: pick.uniform(-1, 1) for w in (word() for _ in range(60)) for key in toxicity.subsequences(w)} | {"": 0.25}
    words = [word() for _ in range(300)]
    expected = [0.25 + sum(weights.get(key, 0.0) * value for key, value in toxicity.subsequences(w).items()) for w in words]
    assert np.allclose(toxicity.Machine(weights).values(words), expected, atol=1e-5)


def test_pseudonyms_are_permutations(spark):
    key = F.lit("made-up secret")
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    spaced = F.concat_ws("-", F.substring("n", 1, 1), F.substring("n", 2, 3))
    found = numbers.select("n", pseudonyms.permute_digits(F.col("n"), key).alias("new"), pseudonyms.permute_digits(spaced, key).alias("spaced")).collect()
    assert len({r.new for r in found}) == 10_000 and sum(r.n == r.new for r in found) < 20
    assert all(r.spaced == f"{r.new[0]}-{r.new[1:]}" for r in found)
    pairs = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    new = [r[0] for r in spark.createDataFrame([(p,) for p in pairs], "p string").select(pseudonyms.permute_letters(F.col("p"), key)).collect()]
    assert sorted(new) == pairs


def test_archives_keep_every_payload(spark):
    pick = random.Random(3)
    bodies = {i: pick.choice([b"", b"\r\n\r\n", b"WARC/1.0\r\n", b"x" * 70_000, bytes(pick.choices("aé日\n".encode()[:2], k=pick.randrange(4)))]).decode("utf-8", "ignore").encode() for i in range(300)}
    files = []
    for start in range(0, 300, 40):
        block = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
        content = f"filedesc://x 0.0.0.0 20240101000000 text/plain {len(block)}\n".encode() + block + b"\n"
        for i in range(start, min(300, start + 40)):
            record = f"HTTP/1.1 200 OK\r\nX-Capture-Key: {i}\r\n\r\n".encode() + bodies[i]
            content += f"http://example.com/{i} 192.0.2.1 20240102030405 text/html {len(record)}\n".encode() + record + b"\n"
        files.append((f"{start}.arc", bytearray(content)))
    path = fresh_path(spark, "warc")
    got = {r.page_id: r for r in archives.convert(spark.createDataFrame(files, "path string, content binary"), path).collect()}
    first = {body: min(i for i, b in bodies.items() if b == body) for body in bodies.values()}
    assert set(got) == set(bodies)
    for i, body in bodies.items():
        revisit = first[body] != i
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type) == (len(body), archives.payload_digest(body), "revisit" if revisit else "response")
        assert got[i].refers_to == (first[body] if revisit else None)
    payloads = archives.read_warc(spark, path).where("record_type = 'response'").collect()
    assert {bytes(r.payload) for r in payloads} == set(first)
