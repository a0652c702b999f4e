"""Secret search against Python's own matching and a plain entropy.  All credentials are made up."""

import random
import re
import string
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from vodlens.llm.secret_scan import CLASSES, find_secrets, window_entropy

PATTERNS = {
    "assign": re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def known(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                out.append((m.start(), order, m.end(), kind))
    return sorted(out)


def test_known_forms(spark):
    rng = random.Random(2)
    pieces = ["password", "PassWd", "SECRET", "token", "api_key", "ApiKey", '"', "'", "=", ":", " ", "  ", "\n", "é", "😀", "AKIA",
              "ABCDEF0123456789", "0123456789abcdef", "deadbeef" * 5, "hunter2", "hunter2hunter2", ".", "-", "x"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "token=" * 500, "x " * 50_000 + "password: letmein-123", "password=abcdefgh", "token = 'short'"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    for row in find_secrets(df).collect():
        assert [tuple(s) for s in row.secrets if s.kind in PATTERNS] == known(texts[row.doc_id])


@pytest.mark.parametrize("kind", CLASSES, ids=lambda k: k.kind)
def test_window_entropy(spark, kind):
    def best(value):
        windows = [Counter(value[i:i + kind.window]) for i in range(len(value) - kind.window + 1)]
        return max([-sum(n / kind.window * log2(n / kind.window) for n in w.values()) for w in windows], default=0)

    rng = random.Random(4)
    values = ["".join(rng.choice(kind.characters[:rng.randint(1, 60)]) for _ in range(n)) for n in (1, 10, 20, 24, 25, 60, 200)]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    for row in df.select("value", window_entropy(F.col("value"), kind).alias("bits")).collect():
        assert row.bits == pytest.approx(best(row.value))


def test_random_strings_only(spark):
    rng = random.Random(6)
    texts = {
        "key " + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40)): ["entropy_base64"],
        "ID " + "".join(rng.choice("0123456789ABCDEF") for _ in range(40)) + ".": ["entropy_hex", "entropy_base64"],
        "Donaudampfschifffahrtsgesellschaftskapitaen": [],
        "123e4567-e89b-12d3-a456-426614174000 src/main/python/package/module_name/file": [],
        "=" * 80 + " " + "xy" * 40: [],
    }
    df = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    for row in find_secrets(df).collect():
        assert {s.kind for s in row.secrets} - {"entropy_base64"} == set(texts[row.doc_id]) - {"entropy_base64"}
        assert bool(row.secrets) == bool(texts[row.doc_id])


def test_short_hexadecimal_strings(spark):
    rng = random.Random(7)
    texts = {n: "see " + "".join(rng.choice("0123456789abcdef") for _ in range(n)) + "." for n in (12, 24, 28, 31, 32, 40)}
    df = spark.createDataFrame([*texts.items()], "doc_id int, text string")
    found = {r.doc_id: {s.kind for s in r.secrets} - {"entropy_base64"} for r in find_secrets(df).collect()}
    assert found == {12: set(), **dict.fromkeys((24, 28, 31), {"entropy_small_hex"}), **dict.fromkeys((32, 40), {"hex"})}


def test_very_many_matches(spark):
    """32,000 digests in one text, and as many assignments in another."""
    rng = random.Random(8)
    digests = [f"{rng.getrandbits(128):032x}" for _ in range(32_000)]
    texts = ["\n".join(digests), " ".join(f"token={d[:9]}" for d in digests)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    for row in find_secrets(df).collect():
        assert [tuple(s) for s in row.secrets if s.kind in PATTERNS] == known(texts[row.doc_id])


def test_no_rows(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id int, text string")).count() == 0
