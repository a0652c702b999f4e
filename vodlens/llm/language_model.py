"""Score texts by a byte-level language model that mixes context predictors.

Each bit of a text is predicted from several contexts: the last one, two,
three and five bytes.  What followed each context in the training texts is
counted without limit: the counts lie in parts, by a hash of the context.  The
texts are dealt into blocks, and each block asks the parts for the votes of the
contexts it has.  A logistic mixer adds up the votes.  Its weights are gated: there
is a set for each bit position and for how well the longest context is known.  The
first weights suit all training texts: each block fits them to what it has learned
from, and the fits are joined.  The mixer refines them for every text as it reads on.
The sum of the costs of all bits is the exact code length of the text, which gives
its probability.

Weights change after the first 128 bytes of a text, the next 256, and so on,
each time by all bits since the last change.  A task can therefore handle the
same stretch of many texts at once.

Beside it stands a unigram base line over the words of all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlens.llm.postings import POSTINGS, SCHEMA, dealt, packed, part_of, unpacked
from vodlens.llm.words import SLICE_BYTES, SPACES, WordKeys, mix, text_slices
from vodlens.session import ensure_checkpoint_dir, tidy_shuffles

#: Bytes in each context.
CONTEXTS = (1, 2, 3, 5)
#: Bytes of text in a block, about.
BLOCK_BYTES = 16_000_000
FIRST_STRETCH = 128
RATE = 0.02
#: Votes are kept in steps of this size, up to 127 steps.
STEP = 1 / 16
#: Newton steps towards the first weights in each block, at most.
PASSES = 16
#: Votes of the longest context for the first bit of a byte that open the next set of weights: seen at all, seen often.
GATES = (1, 64)
#: Words counted by one task call, about.
BLOCK_WORDS = 2_000_000
#: Words that fill more than this part of a block are counted ahead, and their counts sent to every task.
COMMON_PART = 20
#: Words are first counted in so many buckets for each ``BUCKETS_BYTES`` of text, to find those that may be common.
BUCKETS, BUCKETS_BYTES = 1 << 16, 10_000_000_000
_SLICE = 1 << 17
_SPREAD, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_SPREAD), -1, 1 << 64))
_BYTE = np.uint64(8)


def _entry(before: np.ndarray, size: int, byte: np.ndarray) -> np.ndarray:
    """(bytes before, byte) in 64 bits: the context, spread so that it can be told again, and the byte at the end."""
    return (before | np.uint64(size << 40)) * _SPREAD << _BYTE | byte


def _contexts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each of ``CONTEXTS``, the entry at each byte.  Texts begin after zeros."""
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.zeros(len(data), np.uint64)
    for size in range(1, max(CONTEXTS) + 1):
        last = np.zeros(len(data), np.uint8)
        last[size:] = data[:-size]
        for i in range(size):  # a text shorter than this reaches into the next, where the same holds
            last[(starts + i)[:np.searchsorted(starts, len(data) - i)]] = 0
        before <<= np.uint64(8)
        before |= last
        if size in CONTEXTS:
            yield _entry(before, size, data)


def _longest(entries: np.ndarray) -> np.ndarray:
    """Where ``entries`` have the longest context."""
    return np.flatnonzero((entries >> _BYTE) * _BACK >> np.uint64(40) & np.uint64(7) == CONTEXTS[-1])


def _shorter(entries: np.ndarray) -> Iterator[np.ndarray]:
    """For entries with the longest context, those at the same place for each of ``CONTEXTS``."""
    before = (entries >> _BYTE) * _BACK & np.uint64((1 << 40) - 1)
    for size in CONTEXTS:
        yield _entry(before >> np.uint64(8 * (CONTEXTS[-1] - size)), size, entries & np.uint64(255))


def _ended(texts: pa.Array) -> pa.Array:
    """The texts with a zero byte at their end, so that where they end is predicted as well."""
    return pc.binary_join_element_wise(texts, "\0", "")


def entries_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct entries of ``texts``, sorted, and how often each is there."""
    found, times, waiting = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0

    def add_up() -> tuple[np.ndarray, np.ndarray]:
        entries, back = np.unique(np.concatenate(found), return_inverse=True)
        return entries, np.bincount(back, np.concatenate(times), len(entries)).astype(np.int64)

    for _, _, data, offsets in text_slices(texts, 4 * SLICE_BYTES):
        for entries in _contexts(data, offsets):
            entries.sort()
            new = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else np.zeros(0, np.int64)
            found.append(entries[new])
            times.append(np.diff(np.append(new, len(entries))))
            waiting += len(new)
        if waiting > 2_000_000:
            entries, often = add_up()
            found, times, waiting = [entries], [often], 0
    return add_up()


def votes_for(entries: np.ndarray, times: np.ndarray, less: int = 0) -> np.ndarray:
    """For sorted entries: how far their context favours each bit of their byte, as log odds in steps, packed into 64 bits.

    ``less`` is taken off the count of the entry itself.
    """
    votes = np.zeros((len(entries), 8), np.int8)
    above = None
    for bits in range(9 if len(entries) else 0):  # the entries that agree in so many bits of the byte
        same = entries >> np.uint64(8 - bits)
        new = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
        total = np.repeat(np.add.reduceat(times, new), np.diff(np.append(new, len(same))))
        if bits:
            odds = np.log((np.maximum(total - less, 0) + 0.05) / (above - total + 0.05))
            votes[:, bits - 1] = np.clip(np.rint(odds / STEP), -127, 127)
        above = total
    return votes.view(np.int64).ravel()


class VoteTable:
    """Finds the votes of entries, by a hash of the entry."""

    def __init__(self, entries: np.ndarray, votes: np.ndarray):
        keys = entries * _ODD
        order = np.argsort(keys)
        self.keys, self.votes = keys[order], votes[order]
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def __call__(self, entries: np.ndarray) -> np.ndarray:
        keys = entries * _ODD
        at = self.first[(keys >> self.shift).astype(np.int64)]
        later = np.flatnonzero(self.keys[at] != keys)
        while len(later):
            at[later] += 1
            later = later[self.keys[at[later]] != keys[later]]
        return self.votes[at]


def context_votes(blocks: DataFrame, parts: int) -> DataFrame:
    """The votes for all entries of each block, from the counts of all training texts.

    ``blocks`` has ``block``, ``text`` and ``training``.  Returns ``block``, ``entries``, ``votes``,
    ``times``, how often training texts of the block have each entry, and ``others``, the votes
    without one of its occurrences, as if it was not learned from.  All but ``block`` are compressed.
    """

    def ask(group: pa.Table) -> pa.Table:
        block = group["block"][0].as_py()
        texts, training = _ended(group["text"].combine_chunks()), group["training"].combine_chunks()
        learned, often = entries_of(texts.filter(training))
        entries = np.union1d(learned, entries_of(texts.filter(pc.invert(training)))[0])
        times = np.zeros(len(entries), np.int32)
        times[np.searchsorted(entries, learned)] = often
        part = part_of(entries, parts)
        new = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        ends = np.append(new, len(part))
        return pa.table({"part": part[new].astype(np.int32), "block": np.full(len(new), block, np.int64), "size": np.diff(ends),
                         "entries": _compressed(packed(entries, ends)), "times": _compressed(packed(times, ends))})

    def answer(group: pa.Table) -> pa.Table:
        asked, own = _restored(group["entries"], np.uint64), _restored(group["times"], np.int32)
        entries, back = np.unique(asked, return_inverse=True)
        times = np.bincount(back, own, len(entries)).astype(np.int64)
        ends = np.append(0, np.cumsum(group["size"].to_numpy()))
        votes, others = (_compressed(packed(votes_for(entries, times, less)[back], ends)) for less in (0, 1))
        return pa.table([group["block"], group["entries"], votes, group["times"], others], names=["block", "entries", "votes", "times", "others"])

    asked = blocks.groupBy("block").applyInArrow(ask, "part int, block long, size long, entries binary, times binary")
    return asked.groupBy("part").applyInArrow(answer, "block long, entries binary, votes binary, times binary, others binary")


def _compressed(column: pa.Array) -> pa.Array:
    return pa.array([pa.compress(x.as_buffer(), "zstd", asbytes=True) for x in column], pa.binary())


def _restored(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(b"".join(column.to_pylist())), "zstd") as stream:
        return np.frombuffer(stream.read(), kind)


def first_weights() -> np.ndarray:
    """Weights to start from, by context, gate and bit."""
    return np.full((len(CONTEXTS), len(GATES) + 1, 8), 0.4, np.float32)


def _gate(votes: np.ndarray) -> np.ndarray:
    """The set of weights to use, by the votes of the longest context."""
    # How sure a context is of the first bit does not depend on which bit came, so it may choose the weights.
    sure = np.abs(votes.view(np.int8)[::8])
    return sum((sure >= least).astype(np.uint8) for least in GATES)


def _costs(texts: pa.Array, table: VoteTable, start_from: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, the cost of each text in nats, and its last weights, for slices of ``texts``."""
    gates = start_from.shape[1]
    for first, _, data, offsets in text_slices(texts, _SLICE):
        votes = [table(entries) for entries in _contexts(data, offsets)]
        gate = _gate(votes[-1])
        sizes = np.diff(offsets)
        weights = np.tile(start_from, (1, len(sizes), 1))  # a set for each text and gate
        cost = np.zeros(len(sizes))
        start, length = 0, FIRST_STRETCH
        while len(rows := np.flatnonzero(sizes > start)):
            n = np.minimum(sizes[rows] - start, length)
            at = np.repeat(offsets[rows] + start - (np.cumsum(n) - n), n) + np.arange(n.sum())
            # Weights stay as they are within a stretch, so its bytes can be taken set by set.
            sets = np.repeat(np.arange(len(rows)), n) * gates + gate[at]
            at = at[np.argsort(sets.astype(np.uint16) if len(rows) * gates < 1 << 16 else sets, kind="stable")]
            n = np.bincount(sets)
            used = np.flatnonzero(n)
            n = n[used]
            runs, row = np.cumsum(n) - n, rows[used // gates]
            used = row * gates + used % gates
            # A row for each bit, so that sums over the bytes of a set run along memory.
            seen = [v[at].view(np.int8).reshape(-1, 8).T.astype(np.float32, order="C") for v in votes]
            total = np.zeros_like(seen[0])
            for x, w in zip(seen, weights[:, used] * np.float32(STEP), strict=True):
                total += x * np.repeat(w.T, n, axis=1)
            wrong = np.exp(np.minimum(-total, 60))  # odds against the bits that came
            bits = (np.log1p(wrong) if len(at) < 64 else np.log(1 + wrong)).sum(axis=0)
            cost += np.bincount(row, np.add.reduceat(bits, runs, dtype=np.float64), len(cost))
            wrong /= 1 + wrong
            rate = np.float32(RATE * STEP) / np.sqrt(n, dtype=np.float32)
            for k, x in enumerate(seen):
                x *= wrong
                weights[k, used] += (np.add.reduceat(x, runs, axis=1) * rate).T
            start, length = start + length, 2 * length
        yield first, cost, weights.reshape(len(votes), -1, gates, 8)


def _fit(seen: np.ndarray, times: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The cost of bits near the weights that suit them best, as a parabola: its curvature, and beside it curvature times lowest point.

    ``seen`` has the votes of each context for a bit, and ``times`` says how often the bit came.
    """
    best, step, least = start.astype(np.float64), np.zeros(len(start)), np.inf
    for _ in range(PASSES):
        weights = best + step
        odds = 1 + np.exp(np.minimum(-(weights.astype(np.float32) @ seen), 60))
        cost = np.log(odds) @ times + ((weights - start) ** 2).sum() / 2
        if cost > least * (1 + 1e-6):  # too far
            step /= 2
            continue
        best, least = weights, cost
        right = 1 / odds
        pull = times - times * right
        slope = (seen @ pull).astype(np.float64)
        curvature = ((seen * (pull * right)) @ seen.T).astype(np.float64)
        step = np.linalg.solve(curvature + np.eye(len(start)), slope - (best - start))
        if np.abs(step).max() < 0.01:
            break
    return np.column_stack([curvature, curvature @ best + slope])


def fits(entries: np.ndarray, times: np.ndarray, table: VoteTable) -> np.ndarray:
    """What :func:`_fit` finds for each gate and bit, from all places where texts have ``entries``.

    Places with the same longest context and byte have the same votes, so they are taken together.
    """
    at = _longest(entries)
    entries, times = entries[at], times[at].astype(np.float32)
    gate, start = _gate(table(entries)), first_weights()
    found = np.zeros((len(GATES) + 1, 8, len(CONTEXTS), len(CONTEXTS) + 1))
    for g in np.unique(gate):
        at = np.flatnonzero(gate == g)
        votes = np.stack([table(x) for x in _shorter(entries[at])]).view(np.int8).reshape(len(CONTEXTS), -1, 8)
        for bit in range(8):
            found[g, bit] = _fit(votes[:, :, bit] * np.float32(STEP), times[at], start[:, g, bit])
    return found


def joined(found: np.ndarray) -> np.ndarray:
    """The weights where the sum of fits is lowest; those to start from where nothing was learned."""
    start = first_weights().transpose(1, 2, 0)[..., None]
    return np.linalg.solve(found[..., :-1] + np.eye(len(CONTEXTS)), found[..., -1:] + start)[..., 0].transpose(2, 0, 1).astype(np.float32)


def fitted_weights(texts: pa.Array, table: VoteTable) -> np.ndarray:
    """Weights that suit ``texts``."""
    return joined(fits(*entries_of(texts), table))


def learned_weights(votes: DataFrame) -> np.ndarray:
    """Weights that suit all training texts, from the ``votes`` for all blocks."""

    def fit(group: pa.Table) -> pa.Table:
        entries, times = _restored(group["entries"], np.uint64), _restored(group["times"], np.int32)
        own = np.flatnonzero(times)
        found = fits(entries[own], times[own], VoteTable(entries[own], _restored(group["others"], np.int64)[own])).ravel()
        return pa.table({"place": np.arange(len(found)), "value": found})

    sums = np.zeros((len(GATES) + 1, 8, len(CONTEXTS), len(CONTEXTS) + 1))
    fitted = votes.select("block", "entries", "times", "others").groupBy("block").applyInArrow(fit, "place long, value double")
    for place, value in fitted.groupBy("place").agg(F.sum("value")).collect():
        sums.flat[place] = value
    return joined(sums)


def _word_counts(texts: pa.Array) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Row, key of its bag of words, number of words, and (word, times) of each text."""
    keys_of = WordKeys(SPACES)
    for first, _, data, offsets in text_slices(texts):
        words, bounds = keys_of(data, offsets)
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
            own = np.sort(words[a:b])
            new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if b > a else np.zeros(0, np.int64)
            bag = np.empty(len(new), _BAG)
            bag["word"], bag["times"] = own[new], np.diff(np.append(new, len(own)))
            yield row, int(mix(np.add.reduce(mix(own), keepdims=True) + np.uint64(b - a))[0]), b - a, bag


_BAG = np.dtype([("word", np.uint64), ("times", np.int32)])
_WORD = np.dtype([("word", np.uint64)])
_COMMON = np.dtype([("word", np.uint64), ("learned", np.int64)])
_SUMS = np.dtype([("logs", np.float64), ("known", np.int64)])


def common_words(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The words that ``text`` has most often, and how often it does where ``training`` holds, by word.

    There are at most ``COMMON_PART`` of them for each ``BLOCK_WORDS`` words of text.
    Words are first counted by bucket, and then one by one in full buckets only:
    a word cannot be more common than all words of its bucket.
    """
    least = BLOCK_WORDS // COMMON_PART

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, times = WordKeys(SPACES), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                times += np.bincount(part_of(keys_of(data, offsets)[0], buckets).astype(np.int64), minlength=buckets)
        used = np.flatnonzero(times)
        yield pa.record_batch({"bucket": used, "times": times[used]})

    filled = rows.select("text").mapInArrow(fill, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    full = np.zeros(buckets, bool)
    full[filled.where(F.col("times") > least).select("bucket").toPandas()["bucket"].to_numpy(np.int64)] = True
    if not full.any():
        return np.zeros(0, _COMMON)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = WordKeys(SPACES)
        for batch in batches:
            training = batch["training"].to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch["text"]):
                words, bounds = keys_of(data, offsets)
                kept = full[part_of(words, buckets)]
                word, back = np.unique(words[kept], return_inverse=True)
                learned = np.bincount(back, np.repeat(training[first:end], np.diff(bounds))[kept], len(word))
                yield pa.record_batch({"word": word.view(np.int64), "times": np.bincount(back, minlength=len(word)), "learned": learned.astype(np.int64)})

    counts = rows.select("text", "training").mapInArrow(count, "word long, times long, learned long")
    found = counts.groupBy("word").agg(F.sum("times").alias("times"), F.sum("learned").alias("learned")).where(F.col("times") > least)
    table = found.select("word", "learned").toPandas()
    common = np.empty(len(table), _COMMON)
    common["word"], common["learned"] = table["word"].to_numpy(np.int64).view(np.uint64), table["learned"]
    return np.sort(common, order="word")


def _common_in(bag: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a bag are common, and how often training texts have these."""
    at = np.searchsorted(common["word"], bag["word"])
    held = at < len(common)
    held[held] = common["word"][at[held]] == bag["word"][held]
    return held, common["learned"][at[held]]


def word_postings(rows: DataFrame, parts: int, common: np.ndarray) -> DataFrame:
    """The words of all bags but the ``common`` ones, packed by a hash of the word; copies within a task are sent once.

    A word is there as often as the bag has it, which takes less room than a number beside each word.
    """
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags: dict[int, np.ndarray] = {}
        copies: dict[int, int] = {}
        waiting = 0

        def flush() -> pa.RecordBatch:
            values, sizes = np.concatenate([*bags.values()]), [len(b) for b in bags.values()]
            return dealt(part_of(values, parts), np.repeat(np.arange(len(bags)), sizes), np.array([*bags], np.uint64),
                         np.array([*copies.values()], np.int32), values)

        for batch in batches:
            training = batch["training"].to_numpy(zero_copy_only=False)
            for row, key, _, bag in _word_counts(batch["text"]):
                bag = bag[~_common_in(bag, shared.value)[0]]
                if len(bag):
                    words = np.repeat(bag["word"], bag["times"])
                    waiting += 0 if key in bags else len(words)
                    bags[key] = words
                    copies[key] = copies.get(key, 0) + int(training[row])
                if waiting >= 1_000_000:
                    yield flush()
                    bags, copies, waiting = {}, {}, 0
        if bags:
            yield flush()

    return rows.mapInArrow(send, POSTINGS)


def word_scores(rows: DataFrame, words: int, common: np.ndarray) -> tuple[DataFrame, int, int]:
    """Unigram sums of every bag of words, and the number of all and of distinct training words.

    ``rows`` has ``text`` and ``training``; ``words`` is their number.  The
    sums, by ``key``: ``logs``, of log10(c + 1) over the words, where c is how
    often training texts have the word, and ``known``, the words with c > 0.
    The sums leave out the ``common`` words, the two numbers do not.
    """
    parts = 1 + words // BLOCK_WORDS

    def count(group: pa.Table) -> pa.Table:
        keys, copies, sizes = (unpacked(group[c], t) for c, t in (("keys", np.uint64), ("sizes", np.int32), ("counts", np.int32)))
        word = unpacked(group["values"], _WORD)["word"]
        order = np.argsort(word)
        word, doc = word[order], np.repeat(np.arange(len(keys)), sizes)[order]
        new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        often = np.add.reduceat(copies[doc], new, dtype=np.int64)
        total, distinct = int(often.sum()), int((often > 0).sum())
        often = np.repeat(often, np.diff(np.append(new, len(word))))
        sums = np.empty(len(keys), _SUMS)
        sums["logs"] = np.bincount(doc, np.log10(often + 1), len(keys))
        sums["known"] = np.bincount(doc, often > 0, len(keys))
        once = np.unique(keys, return_index=True)[1]  # copies from several tasks have the same sums
        out = dealt(part_of(keys[once], parts), np.arange(len(once)), keys[once], np.zeros(len(once), np.int32), sums[once])
        # The part's totals travel as a row of their own.
        extra = pa.table({"part": pa.array([-1], pa.int32()), **{c: pa.array([v.tobytes()], pa.binary()) for c, v in zip(
            SCHEMA.names[1:], (np.zeros(1, np.uint64), np.zeros(1, np.int32), np.zeros(1, np.int32), np.array([total, distinct])), strict=True)}})
        return pa.concat_tables([pa.Table.from_batches([out]), extra])

    def add(group: pa.Table) -> pa.Table:
        keys, back = np.unique(unpacked(group["keys"], np.uint64), return_inverse=True)
        sums = unpacked(group["values"], _SUMS)
        return pa.table({"key": keys.view(np.int64), "logs": np.bincount(back, sums["logs"], len(keys)),
                         "known": np.bincount(back, sums["known"], len(keys)).astype(np.int64)})

    with tidy_shuffles(rows.sparkSession):
        counted = word_postings(rows, parts, common).groupBy("part").applyInArrow(count, POSTINGS).checkpoint()
    totals = [np.frombuffer(r["values"], np.int64) for r in counted.where("part < 0").select("values").collect()]
    total, distinct = np.sum([*totals, [common["learned"].sum(), (common["learned"] > 0).sum()]], axis=0).tolist()
    return counted.where("part >= 0").groupBy("part").applyInArrow(add, "key long, logs double, known long"), total, distinct


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of each ``text``, by a model of the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that training texts have), ``train_tokens``, ``base_score`` (unigrams, with
    one added to each count) and ``score`` (the byte model).  A null text is
    an empty one; repeated rows are scored alike; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    common = common_words(rows, BUCKETS * (1 + size // BUCKETS_BYTES))
    blocks = 1 + size // BLOCK_BYTES
    rows_in_blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    with tidy_shuffles(docs.sparkSession):
        votes = context_votes(rows_in_blocks.select("block", "text", "training"), blocks).checkpoint()
        weights = learned_weights(votes)
    shared = docs.sparkSession.sparkContext.broadcast((weights, common))

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        weights, common = shared.value
        text = group["text"].combine_chunks()
        bags, sums = [], np.zeros(len(text), _SUMS)
        for row, key, n, bag in _word_counts(text):
            bags.append((key, n))
            held, often = _common_in(bag, common)
            times = bag["times"][held]
            sums[row] = times @ np.log10(often + 1), times @ (often > 0)
        table = VoteTable(_restored(answers["entries"], np.uint64), _restored(answers["votes"], np.int64))
        costs = [cost for _, cost, _ in _costs(_ended(text), table, weights)]
        key, n = np.array(bags, np.uint64).reshape(-1, 2).T.copy()
        return pa.table([group["doc_id"], group["training"], key.view(np.int64), n.astype(np.int64), sums["logs"].copy(), sums["known"].copy(),
                         -np.concatenate(costs) / np.log(10)], names=["doc_id", "training", "key", "n", "common_logs", "common_known", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    with tidy_shuffles(docs.sparkSession):
        scored = rows_in_blocks.groupBy("block").cogroup(votes.select("block", "entries", "votes").groupBy("block")).applyInArrow(
            score, f"doc_id {kind}, training boolean, key long, n long, common_logs double, common_known long, score double").checkpoint()
    words, ends = scored.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if("training")).first()
    sums, total, distinct = word_scores(rows.select("text", "training"), words, common)
    total, distinct = total + ends, distinct + (ends > 0)
    ended = float(np.log10(ends + 1))
    return scored.join(sums, "key", "left").select(
        "doc_id", (F.col("n") + 1).alias("n_tokens"), (F.coalesce("known", F.lit(0)) + F.col("common_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.coalesce("logs", F.lit(0.0)) + F.col("common_logs") + ended - (F.col("n") + 1) * float(np.log10(total + distinct + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from six sevenths; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out).withColumn("held_out", held_out)
