"""Find secrets in texts: known forms, and random-looking strings by their entropy.

Known forms are assignments of a value to a name such as ``password``, cloud
access keys and long hexadecimal strings.  Other candidates are long runs of
the characters of one class.  A window slides over each, counting its
characters: one enters, one leaves, and the Shannon entropy changes by just
these two.  A candidate whose best window reaches its class's threshold is
reported, unless the allow-list names it.

Everything is column expressions within a row, so nothing is shuffled.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE = "[A-Za-z0-9+/_.=-]"
#: Known forms: kind, pattern, group that must be long enough, its least length.
KNOWN = (
    ("assign", rf"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?({VALUE}+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)


class CharacterClass(NamedTuple):
    kind: str
    characters: str  #: as in a regular expression's brackets; each character counts by itself
    window: int
    bits: float      #: entropy that a window of random characters mostly reaches, and words do not


#: A random window of 24 has about 3.5 bits in hexadecimal; one of 20 about 4.1 bits in Base64.
CLASSES = (
    CharacterClass("entropy_hex", "0123456789ABCDEF", 24, 3.1),
    CharacterClass("entropy_small_hex", "0123456789abcdef", 24, 3.1),
    CharacterClass("entropy_base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 20, 3.8),
)
#: Candidates that are no secrets: one case of letters only, digits only, UUIDs, paths, long hexadecimal strings (a known form).
ALLOWED = (
    r"[-_/=+]*[A-Z]?[a-z]+([-_/=+]+[A-Za-z]?[a-z]*)*", r"[A-Z_=-]+", r"[0-9_=+/-]+", r"[0-9a-f]{32,}",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", r"/?([A-Za-z0-9_-]{1,16}/)+[A-Za-z0-9_-]{0,16}",
)
#: Matches folded at once: a fold copies what it has found with every further match.
FOLD = 200


def _matches(text: Column, kind: str, pattern: str, group: int, order: int) -> Column:
    """All leftmost matches of ``pattern``: kind, start, end (code points), the group's text.

    Splitting at the matches gives the texts between them, and so their places.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.filter(F.array(F.struct(F.lit(0).alias("start"), F.lit(order).alias("order"), F.lit(0).alias("end"),
                                     F.lit(kind).alias("kind"), F.lit("").alias("value"))), lambda _: F.lit(False))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(part["all"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(found))).alias("found"))

    def fold(parts: Column) -> Column:
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add)

    def join(state: Column, group: Column) -> Column:
        moved = F.transform(group["found"], lambda m: F.struct(
            (m["start"] + state["at"]).alias("start"), m["order"].alias("order"), (m["end"] + state["at"]).alias("end"), m["kind"].alias("kind"), m["value"].alias("value")))
        return F.struct((state["at"] + group["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    # A list of one list, so that the inner one is made once and not for each group.
    groups = F.flatten(F.transform(F.array(parts), lambda all: F.transform(
        F.sequence(F.lit(1), F.size(all), F.lit(FOLD)), lambda i: fold(F.slice(all, i, FOLD)))))
    nothing = F.struct(F.lit(0).alias("at"), F.filter(F.array(none), lambda _: F.lit(False)).alias("found"))
    found = F.aggregate(groups, nothing, join, lambda state: F.flatten(state["found"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def window_entropy(value: Column, kind: CharacterClass) -> Column:
    """The highest Shannon entropy, in bits, of any ``kind.window`` characters in a row of ``value``.

    A character outside the class counts as one more kind of its own; a
    shorter ``value`` has entropy 0.
    """
    size = kind.window
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(size + 2)])
    weight = lambda n: F.get(weights, n)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(kind.characters), c))
    # Each step has the character that enters and the one that leaves (-1: none yet).
    steps = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(-1), size), codes).alias("old"))
    counts = F.array_repeat(F.lit(0), len(kind.characters) + 1)

    def slide(state: Column, step: Column) -> Column:
        new, old, n = step["new"], step["old"], state["counts"]
        moved = F.when(new == old, F.lit(0.0)).otherwise(
            weight(F.get(n, new) + 1) - weight(F.get(n, new))
            + F.when(old < 0, F.lit(0.0)).otherwise(weight(F.get(n, old) - 1) - weight(F.get(n, old))))
        total = state["sum"] + moved
        full = state["seen"] + 1 >= size
        return F.struct(
            F.transform(n, lambda c, i: c + (i == new).cast("int") - (i == old).cast("int")).alias("counts"),
            total.alias("sum"), (state["seen"] + 1).alias("seen"),
            F.when(full, F.greatest(state["best"], F.lit(log2(size)) - total / size)).otherwise(state["best"]).alias("best"))

    start = F.struct(counts.alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(0.0).alias("best"))
    return F.aggregate(F.filter(steps, lambda s: s["new"].isNotNull()), start, slide, lambda state: state["best"])


def secret_spans(text: Column) -> Column:
    """Array of (``start``, ``order``, ``end``, ``kind``) of all secrets in ``text``, sorted; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    allowed = "^(" + "|".join(ALLOWED) + ")$"

    def known(order: int, kind: str, pattern: str, group: int, least: int) -> Column:
        return F.filter(_matches(text, kind, pattern, group, order), lambda m: F.length(m["value"]) >= least)

    def random(order: int, kind: CharacterClass) -> Column:
        candidates = _matches(text, kind.kind, f"[{kind.characters}]{{{kind.window},}}", 0, order)
        return F.filter(candidates, lambda m: ~m["value"].rlike(allowed) & (window_entropy(m["value"], kind) >= kind.bits))

    found = [*(known(i, *k) for i, k in enumerate(KNOWN)), *(random(i, k) for i, k in enumerate(CLASSES, len(KNOWN)))]
    return F.array_sort(F.transform(F.concat(*found), lambda m: F.struct(m["start"], m["order"], m["end"], m["kind"])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``secrets`` in its ``text``, one row for each row; other columns are ignored."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them stand."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    known = [kind for kind, *_ in KNOWN]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, known),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(known))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
