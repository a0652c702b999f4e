"""Alignment of two tokenizers: which token ids stand for the same bytes.

Both tokenizers cut the same text.  Wherever a token of each ends, the text is
cut into a group, and all tokens of a group are linked with one another.  How
well a pair of ids corresponds is the number of documents that hold it linked.

These numbers come from an inverted index of compressed bitmaps.  Documents
are dealt into blocks and numbered there.  For every pair of ids, a block has
a bitmap of the documents that hold it, and for documents with several such
links further bitmaps, the planes: one for each binary digit of the links
beyond the first.  Blocks have no documents in common, so the union of a
pair's bitmaps is all of them side by side, and its population count the sum
of theirs.  The same postings then carry each pair's count back to the documents.

:func:`index_links` stores the index; :func:`pair_counts` and
:func:`score_documents` read it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.llm.postings import packed
from vodlens.session import job_dir

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Characters of text aligned at once; a longer text is aligned alone.
SLICE_CHARS = 1 << 20
#: A block of documents ends at this many of them, or so many different links, a pair counted once for each document.
BLOCK_DOCS, BLOCK_LINKS = 1 << 16, 4_000_000
#: In groups with more pairs of tokens than this, equal tokens are counted first.
GROUP_PAIRS = 4096

#: How byte-level tokenizers of this family split a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder cannot split longer white space.
LONG_SPACE = re.compile(r"\s{2000}")

DOCUMENT = "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>"
POSTING = "struct<a: int, b: int, weight: long, first: boolean, n: int, docs: binary>"


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level tokenizer from its JSON file; special tokens in a text are plain text."""

    def __init__(self, file: bytes):
        self.file = file.decode()
        characters = _byte_characters()
        special = {t["content"] for t in json.loads(self.file)["added_tokens"]}
        vocabulary = json.loads(self.file)["model"]["vocab"]
        ranks = {bytes(characters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.encoder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.slow = None
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> list[int]:
        if not LONG_SPACE.search(text):
            return self.encoder.encode_ordinary(text)
        if self.slow is None:
            self.slow = tokenizers.Tokenizer.from_str(self.file)
            self.slow.encode_special_tokens = True
        return self.slow.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> bytes:
        return self.encoder.decode_bytes(ids)


class PieceTokenizer:
    """A tokenizer of word pieces from its model file; it puts a space before the text."""

    def __init__(self, file: bytes):
        self.encoder = model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(p) for p in self.bytes])

    def encode(self, text: str) -> list[int]:
        return self.encoder.encode(text, num_threads=1)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])


class Links(NamedTuple):
    """What the aligned texts of a slice have; the first columns hold a value for each text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    text: np.ndarray  #: for each kind of link in a text: the text,
    a: np.ndarray     #: both ids,
    b: np.ndarray
    times: np.ndarray  #: and how many such links it has


def _group_links(first_a: np.ndarray, many_a: np.ndarray, first_b: np.ndarray, many_b: np.ndarray, a: np.ndarray,
                 b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, both ids and number of all links; in large groups equal links are taken together."""
    large = many_a * many_b > GROUP_PAIRS
    own = np.where(large, 0, many_a * many_b)
    group = np.repeat(np.arange(len(own)), own)
    within = np.arange(len(group)) - np.repeat(np.cumsum(own) - own, own)
    out = [(group, a[first_a[group] + within // many_b[group]], b[first_b[group] + within % many_b[group]], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(large).tolist():
        ids_a, times_a = np.unique(a[first_a[g]:first_a[g] + many_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g]:first_b[g] + many_b[g]], return_counts=True)
        out.append((np.full(len(ids_a) * len(ids_b), g), np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)), np.outer(times_a, times_b).ravel()))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


class Aligner:
    """Cuts texts with both tokenizers and links their tokens."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.a, self.b = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        names = [[str(i) for i in range(len(t.lengths))] for t in (self.a, self.b)]
        # Each id as it is written before another one of its tokenizer, and as the last one of a group.
        self.written = [f"{i}{end}".encode() for ids, ends in zip(names, (",|", ",;"), strict=True) for end in ends for i in ids]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none where either does not give back the text."""
        if not text:
            return [], []
        a, b = self.a.encode(" " + text), self.b.encode(text)
        whole = (" " + text).encode()
        return (a, b) if self.a.decode(a) == whole == self.b.decode(b) else ([], [])

    def __call__(self, texts: list[str | None]) -> Links:
        pairs = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(p[i]) for p in pairs], np.int64) for i in (0, 1))
        a, b = (np.fromiter((x for p in pairs for x in p[i]), np.int64, n.sum()) for i, n in ((0, n_a), (1, n_b)))
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = np.zeros(1 + (ends_a[-1] if len(a) else 0), np.int8)
        ends[ends_a] += 1
        ends[ends_b] += 1
        last_a, last_b = ends[ends_a] == 2, ends[ends_b] == 2  # a text's end is the end of a group, too
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        many_a, many_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        text_end = np.searchsorted(until_a, np.cumsum(n_a), side="right")  # groups until the end of each text
        n_groups = np.diff(text_end, prepend=0)
        group_text = np.repeat(np.arange(len(texts)), n_groups)

        # Ids in the order in which groups are written: those of one tokenizer, then those of the other.
        codes = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.repeat(np.arange(len(many_a)), many_a), np.repeat(np.arange(len(many_b)), many_b)
        size_a, size_b = len(self.a.lengths), len(self.b.lengths)
        codes[np.arange(len(a)) + (until_b - many_b)[group_a]] = a + size_a * last_a
        codes[np.arange(len(b)) + until_a[group_b]] = b + 2 * size_a + size_b * last_b
        codes, digests, at = codes.tolist(), [], 0
        for n in (n_a + n_b).tolist():
            digests.append(sha256(b"".join([self.written[c] for c in codes[at:at + n]])[:-1]).hexdigest() if n else "")
            at += n

        group, a, b, times = _group_links(until_a - many_a, many_a, until_b - many_b, many_b, a, b)
        text = group_text[group]
        kinds, back = np.unique((text << 48) | (a << 24) | b, return_inverse=True)
        sums = np.zeros(len(kinds), np.int64)
        np.add.at(sums, back, times)
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, group_text, many_a * many_b)
        return Links(n_a, n_b, n_groups, n_links, digests, kinds >> 48, kinds >> 24 & 0xFFFFFF, kinds & 0xFFFFFF, sums)


def compressed(rows: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Rows that have documents, their number, and the bitmaps: lists of two-byte numbers or, if shorter, ``size`` bits.

    ``rows`` is sorted, and ``docs`` within each row.
    """
    new = np.flatnonzero(np.diff(rows, prepend=-1))
    many = np.diff(np.append(new, len(rows)))
    bitmaps = packed(docs.astype(np.uint16), np.append(new, len(rows)))
    dense = np.flatnonzero(16 * many > 8 * -(-size // 8))
    if len(dense):
        bitmaps = bitmaps.to_pylist()
        for i in dense.tolist():
            bits = np.zeros(size, bool)
            bits[docs[new[i]:new[i] + many[i]]] = True
            bitmaps[i] = np.packbits(bits).tobytes()
        bitmaps = pa.array(bitmaps, pa.binary())
    return rows[new], many, bitmaps


def members(bitmap: bytes, n: int) -> np.ndarray:
    """The documents of a bitmap that has ``n``."""
    return np.frombuffer(bitmap, np.uint16) if len(bitmap) == 2 * n else np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _block_postings(found: list[tuple[np.ndarray, ...]], size: int) -> Iterator[pa.StructArray]:
    """The bitmaps of a block: first all documents of each pair, then the planes of further links."""
    doc, a, b, times = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort((a << 40) | (b << 16) | doc)
    doc, pair, more = doc[order], (a[order] << 24) | b[order], times[order] - 1
    kept, plane = np.ones(len(doc), bool), -1
    while kept.any():
        pairs, many, bitmaps = compressed(pair[kept], doc[kept], size)
        weight = np.full(len(pairs), 1 << max(plane, 0), np.int64)
        columns = (pairs >> 24).astype(np.int32), (pairs & 0xFFFFFF).astype(np.int32), weight, np.full(len(pairs), plane < 0), many.astype(np.int32), bitmaps
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["a", "b", "weight", "first", "n", "docs"])
        plane += 1
        while plane < 63 and (more >> plane).any() and not (more >> plane & 1).any():
            plane += 1
        kept = (more >> plane & 1).astype(bool) if plane < 63 else np.zeros(len(doc), bool)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    first = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= SLICE_CHARS or i + 1 - first >= 4096:
            yield first, i + 1
            first, chars = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def index_links(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Store the alignment of ``docs`` in the shared job folder, and return it as stored.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Rows are of two
    kinds, told apart by the column that is not null:

    * ``document``: counts of a text's tokens (``n_a``, ``n_b``), groups and
      links, and the SHA-256 of its groups written as ids
      (``a1,a2|b1;a3|b2,b3``), with ``doc_id``, ``block`` and the number
      ``doc`` within the block;
    * ``posting``: for a pair of ids (``a``, ``b``) and a ``block``, a bitmap
      ``docs`` of ``n`` documents.  The ``first`` one has all that hold the
      pair; the others, with their ``weight``, add up to the links beyond one.

    Null and empty texts, and those that a tokenizer does not give back byte
    for byte, have no tokens: zeros and an empty digest.  Repeated rows are
    documents of their own.  An empty table gives an empty index.
    """
    spark = docs.sparkSession
    with open(byte_file, "rb") as one, open(piece_file, "rb") as other:
        files = spark.sparkContext.broadcast((one.read(), other.read()))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*files.value)
        block, doc, found, links = uuid.uuid4().int >> 66, 0, [], 0

        def rows(n: int, kind: pa.DataType, **columns: pa.Array) -> pa.RecordBatch:
            types = {"block": pa.int64(), "doc": pa.int32(), "doc_id": kind, "document": document, "posting": posting}
            columns["block"] = pa.array(np.full(n, block))
            return pa.record_batch([columns[c].cast(t) if c in columns else pa.nulls(n, t) for c, t in types.items()], names=list(types))

        document = pa.struct([*((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string())])
        posting = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("weight", pa.int64()), ("first", pa.bool_()), ("n", pa.int32()), ("docs", pa.binary())])
        kind = pa.null()
        for batch in batches:
            texts, kind = batch["text"].to_pylist(), batch["doc_id"].type
            for first, end in _slices(texts):
                if doc + end - first > BLOCK_DOCS or links > BLOCK_LINKS:
                    for column in _block_postings(found, doc):
                        yield rows(len(column), kind, posting=column)
                    block, doc, found, links = uuid.uuid4().int >> 66, 0, [], 0
                own = align(texts[first:end])
                counts = pa.StructArray.from_arrays([pa.array(c) for c in own[:5]], names=[f.name for f in document])
                yield rows(end - first, kind, doc=pa.array(np.arange(doc, doc + end - first)), doc_id=batch["doc_id"].slice(first, end - first), document=counts)
                found.append((own.text + doc, own.a, own.b, own.times))
                doc, links = doc + end - first, links + len(own.text)
        if found:
            for column in _block_postings(found, doc):
                yield rows(len(column), kind, posting=column)

    path = job_dir(spark, "token-links")
    rows = docs.select("doc_id", "text").mapInArrow(index, f"block long, doc int, doc_id {id_type}, document {DOCUMENT}, posting {POSTING}")
    rows.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """For each linked pair of ids ``a`` and ``b``: how many documents hold it, and whether no pair of ``a`` has more (``best``)."""
    pairs = index.where("posting.first").groupBy("posting.a", "posting.b").agg(F.sum("posting.n").alias("documents"))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score_documents(index: DataFrame) -> DataFrame:
    """The counts of every document, with ``n_best``, its links of a best pair, and ``count_sum``, the counts of all its links added up."""
    postings = index.where("posting is not null").select("block", "posting.*")
    counted = postings.join(pair_counts(index), ["a", "b"]).select("block", "weight", "n", "docs", "documents", "best")

    def scores(group: pa.Table) -> pa.Table:
        n, weight, documents = (group[c].to_numpy().astype(np.int64) for c in ("n", "weight", "documents"))
        docs = np.concatenate([members(bits, size) for bits, size in zip(group["docs"].to_pylist(), n.tolist(), strict=True)]).astype(np.int64)
        sums = np.zeros((2, docs.max() + 1), np.int64)
        np.add.at(sums[0], docs, np.repeat(weight * group["best"].to_numpy(zero_copy_only=False), n))
        np.add.at(sums[1], docs, np.repeat(weight * documents, n))
        return pa.table({"block": np.full(sums.shape[1], group["block"][0].as_py()), "doc": np.arange(sums.shape[1], dtype=np.int32), "n_best": sums[0], "count_sum": sums[1]})

    found = counted.groupBy("block").applyInArrow(scores, "block long, doc int, n_best long, count_sum long")
    documents = index.where("document is not null").select("block", "doc", "doc_id", "document.*")
    score = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return documents.join(found, ["block", "doc"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *score, "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well two tokenizers correspond in each document.

    Their files are in ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    return score_documents(index_links(spark.read.parquet(f"{folder}/documents.parquet"), *files))
