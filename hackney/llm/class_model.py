"""Scoring texts with a class-based bigram model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import documents, mix64, slices
from hackney.session import materialize

CLASSES = 48
# Classes of their own: the end of a text, and words that no sweep has placed yet.
ENDS, WAITING = CLASSES, CLASSES + 1
ALL_CLASSES = CLASSES + 2
# The most frequent words change classes one after the other, the many others side by side.
LEADING = 1000
# Unknown words are told apart by their length in bytes, up to this one.
LENGTHS = 16
# Keys of so many frequent words travel to every task (16 bytes each); others get numbers from hashes.
CARRIED = 200_000
# Other words whose numbers are dealt at once.
NUMBERED = 50_000
# Word counts that a task holds before it adds them up and passes them on.
COUNTED = 4_000_000
# Tokens whose neighbours a task sorts at once; this takes about 100 bytes for each.
SORTED = 500_000
# Neighbours in one block of words, which a task holds at once.
BLOCK = 2_000_000
# Observations that a class's overall share is worth when transitions are smoothed.
PRIOR = 20.0
# The key of the end of a text, which counts as a token. Words have the highest bit set.
END = 0


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and lengths (from 0) of a text's words, A-Z lower-cased, and of its end."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    keys = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    lengths = np.minimum(np.fromiter(map(len, words), np.int64, len(words)), LENGTHS) - 1
    return np.append(keys | np.uint64(1 << 63), np.uint64(END)), np.append(lengths, LENGTHS)


def coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of texts, one after the other, as places among their distinct ones; the number of
    tokens of each text; and keys and lengths of the distinct ones."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = split.flatten()
    some = pc.greater(pc.binary_length(words), 0)  # blanks at either side of a text leave empty words
    row = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())[some.to_numpy(zero_copy_only=False)]
    words = words.filter(some).view(pa.binary()).dictionary_encode()
    keys, lengths = words_of(b" ".join(words.dictionary.to_pylist()))
    sizes = np.bincount(row, minlength=len(texts)) + 1
    places = np.full(sizes.sum(), len(keys) - 1)
    places[np.arange(len(row)) + row] = words.indices.to_numpy()
    return places, sizes, keys, lengths


def _count_words(batches):
    def counted(parts):
        keys, lengths, n = map(np.concatenate, zip(*parts))
        found, first, at = np.unique(keys, return_index=True, return_inverse=True)
        lengths, n = lengths[first], np.bincount(at, n).astype(np.int64)
        for i in range(0, len(found), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(found[part].view(np.int64)), pa.array(lengths[part]), pa.array(n[part])], ["key", "length", "n"])

    parts, waiting = [], 0
    for batch in slices(batches):
        places, _, keys, lengths = coded(batch.column("text"))
        parts.append((keys, lengths, np.bincount(places)))
        waiting += len(keys)
        if waiting >= COUNTED:
            yield from counted(parts)
            parts, waiting = [], 0
    if parts:
        yield from counted(parts)


class Lookup:
    """Finds the places of word keys in a list of known ones."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the list, or -1."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def _slots(keys: np.ndarray, level: int, sizes) -> np.ndarray:
    return mix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % sizes


def _place_keys(table: pa.Table) -> pa.Table:
    """Give each key a bit of its own: those that share one with others try again on the next level."""
    keys, levels = table["key"].to_numpy().view(np.uint64), []
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        at = _slots(keys, len(levels), np.uint64(size))
        own = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(own, bitorder="little").tobytes())
        keys = keys[~own[at]]
    return pa.table({"part": table["part"][:1], "levels": pa.array([levels], pa.list_(pa.binary()))})


class Numbers:
    """Numbers words by their keys: known ones by their places, all others from there.

    The others' keys are not kept. Each has a bit of its own in ``placed`` (about four bits a word),
    and its number is how many bits are set before. A key that was not placed gets any number.
    """

    def __init__(self, known: Lookup, placed: DataFrame):
        rows = sorted(placed.collect())
        self.known = known
        self.parts = rows[-1]["part"] + 1 if rows else 0
        self.starts = np.zeros((self.parts, max((len(r["levels"]) for r in rows), default=0)), np.uint64)
        self.sizes = np.ones_like(self.starts)
        levels, start = [], 0
        for r in rows:
            for i, bits in enumerate(r["levels"]):
                self.starts[r["part"], i], self.sizes[r["part"], i] = start, 8 * len(bits)
                levels.append(bits)
                start += 8 * len(bits)
        self.bits = np.frombuffer(b"".join(levels), np.uint64)
        set_bits = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        self.before = len(known.keys) + np.append(0, set_bits)[:-1]
        self.others = int(set_bits[-1]) if len(set_bits) else 0

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        number = self.known(keys)
        if not self.parts:
            return number
        left = np.flatnonzero(number < 0)
        number[left] = len(self.known.keys)
        keys = keys[left]
        part = (keys >> np.uint64(40)) % np.uint64(self.parts)
        for level in range(self.sizes.shape[1]):
            at = self.starts[part, level] + _slots(keys, level, self.sizes[part, level])
            cell, bit = at >> np.uint64(6), at & np.uint64(63)
            bits = self.bits[cell]
            found = (bits >> bit) & np.uint64(1) == 1
            below = bits & ((np.uint64(1) << bit) - np.uint64(1))
            number[left[found]] = (self.before[cell] + np.bitwise_count(below))[found]
            left, keys, part = left[~found], keys[~found], part[~found]
        return number


def _weight(x):
    return x * np.log(np.maximum(x, 1))


def likelihood(between: np.ndarray) -> float:
    """What class bigrams say about each other, in nats, up to a constant."""
    return float(_weight(between).sum() - _weight(between.sum(0)).sum() - _weight(between.sum(1)).sum())


def exchange_clusters(pairs: np.ndarray, movable: int, classes: int = CLASSES, group: np.ndarray | None = None) -> np.ndarray:
    """Assign items to classes so that class bigrams say the most about each other.

    ``pairs[i, j]`` counts item j after item i. The first ``movable`` items move between
    ``classes`` classes, one at a time, each to the class with the highest likelihood, until no
    item moves. Other items stay where ``group``, the classes to start from, has them; without it
    each is a class of its own.
    """
    f = _weight
    items = len(pairs)
    group = np.concatenate([np.arange(movable) % classes, classes + np.arange(items - movable)]) if group is None else group.copy()
    total = max(classes, int(group.max()) + 1)
    least = 1e-12 * float(f(pairs.sum())) + 1e-9  # smaller gains are rounding errors

    def by_class(rows):  # sums of each row over the classes of its columns
        return np.stack([np.bincount(group, row, total) for row in rows])

    between = by_class(by_class(pairs).T).T.astype(np.float64)
    leaving, entering = pairs.sum(1).astype(np.float64), pairs.sum(0).astype(np.float64)
    out, into = np.bincount(group, leaving, total), np.bincount(group, entering, total)
    moved = True
    while moved:
        moved = False
        for item in range(movable):
            old, own = group[item], float(pairs[item, item])
            after = np.bincount(group, pairs[item], total)
            before = np.bincount(group, pairs[:, item], total)
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            out[old] -= leaving[item]
            into[old] -= entering[item]
            rows, columns = between[:classes], between[:, :classes].T
            gain = (f(rows + after) - f(rows)).sum(1) + (f(columns + before) - f(columns)).sum(1)
            k = np.arange(classes)
            inner = between[k, k]
            gain += f(inner + after[k] + before[k] + own) + f(inner) - f(inner + after[k]) - f(inner + before[k])
            gain -= f(out[k] + leaving[item]) - f(out[k]) + f(into[k] + entering[item]) - f(into[k])
            new = int(gain.argmax())
            if gain[new] <= gain[old] + least:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            out[new] += leaving[item]
            into[new] += entering[item]
            group[item] = new
            moved |= new != old
    return group


def _pack(words: np.ndarray, others: np.ndarray, blocks: int):
    """Neighbours by block of words: ``block, words, others``, both as 32-bit integers and in order."""
    each = int(words.max(initial=0)) // blocks + 1
    code = np.sort(((words % blocks * each + words // blocks) << 32 | others).astype(np.uint64))
    block, word = np.divmod((code >> np.uint64(32)).astype(np.int64), each)
    words, others = (word * blocks + block).astype(np.uint32), code.astype(np.uint32)
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else []
    for start, end in zip(starts, [*starts[1:], len(block)]):
        yield int(block[start]), words[start:end].tobytes(), others[start:end].tobytes()


def _merge_blocks(batches):
    """Bring the parts of a task's blocks together: each word once, with how many different neighbours it has, these, and how often."""
    parts = {}
    for batch in batches:
        for block, words, others in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "others"))):
            parts.setdefault(block, []).append((words, others))
    while parts:
        _, found = parts.popitem()
        words, others = (np.frombuffer(b"".join(p), np.uint32) for p in zip(*found))
        code, times = np.unique(words.astype(np.uint64) << np.uint64(32) | others, return_counts=True)
        words, spans = np.unique(code >> np.uint64(32), return_counts=True)
        yield pa.RecordBatch.from_pylist([{c: x.astype(np.uint32).tobytes() for c, x in (("words", words), ("spans", spans), ("others", code), ("times", times))}])


def _runs(batches, words_at_once: int):
    """Words of merged blocks, how many neighbours each has, these, which of them come after, and how often."""
    for batch in batches:
        for row in range(batch.num_rows):
            words, spans, others, times = (np.frombuffer(batch.column(c)[row].as_buffer(), np.uint32) for c in ("words", "spans", "others", "times"))
            ends = np.append(0, np.cumsum(spans, dtype=np.int64))
            for i in range(0, len(words), words_at_once):
                part = slice(i, i + words_at_once)
                near = slice(ends[i], ends[min(i + words_at_once, len(words))])
                yield words[part], spans[part], others[near] >> 1, others[near] & 1, times[near]


def _neighbours(texts: DataFrame, known: Lookup, placed: DataFrame, leading: int, tokens: int) -> tuple[np.ndarray, DataFrame]:
    """Count which leading words follow each other, and collect the neighbours of every other word in blocks.

    Words go by numbers: 0 is the end of a text, then come the leading words, then all others.
    ``placed`` has the bits from which words that are not in ``known`` get theirs.
    """
    edge, blocks = leading + 1, max(1, -(-2 * tokens // BLOCK))
    shared = texts.sparkSession.sparkContext.broadcast(Numbers(known, placed))
    names = ["block", "words", "others", "pair", "n"]

    def collect(batches):
        pairs, codes, waiting = np.zeros(edge * edge, np.int64), [], 0

        def passed_on():
            code = np.concatenate([np.zeros(1, np.int64), *codes])  # a text begins after an end
            left, right = code[:-1], code[1:]
            lead = code <= leading
            both = lead[:-1] & lead[1:]
            np.add(pairs, np.bincount(left[both] * edge + right[both], minlength=edge * edge), out=pairs)
            word = np.concatenate([left[~lead[:-1]], right[~lead[1:]]])
            other = np.concatenate([right[~lead[:-1]] * 2 + 1, left[~lead[1:]] * 2])
            for block, w, o in _pack(word, other, blocks):
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([w]), pa.array([o]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], names)

        for batch in slices(batches):
            places, _, keys, _ = coded(batch.column("text"))
            codes.append(shared.value(keys)[places])
            waiting += len(places)
            if waiting >= SORTED:
                yield from passed_on()
                codes, waiting = [], 0
        if codes:
            yield from passed_on()
        seen = np.flatnonzero(pairs)
        for i in range(0, len(seen), 100_000):
            part = seen[i:i + 100_000]
            nothing = [pa.nulls(len(part), kind) for kind in (pa.int64(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(part), pa.array(pairs[part])], names)

    found = materialize(texts.mapInArrow(collect, "block long, words binary, others binary, pair long, n long"), "neighbours")
    fixed = np.zeros(edge * edge, np.int64)
    sums = found.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    fixed[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    merged = (found.where("block is not null").select(*names[:3]).repartition(blocks, "block")
              .mapInArrow(_merge_blocks, "words binary, spans binary, others binary, times binary"))
    return fixed.reshape(edge, edge), materialize(merged, "word-neighbours")


def cluster_words(fixed: np.ndarray, blocks: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign all words to classes; gives the class of each number and the counts of class bigrams.

    A sweep exchanges the leading words one by one, then finds the best class for each other word,
    all at once, given the classes around it. Words that move together can get in each other's
    way: moves that don't raise the likelihood are taken back and half of them tried, down to a
    single one. Sweeps go on until no word moves or none of these parts raises the likelihood.
    """
    context = blocks.sparkSession.sparkContext
    edge, size = len(fixed), len(fixed) + ALL_CLASSES
    group = np.full(words + 1, WAITING, np.uint8)
    group[0] = ENDS
    group[1:edge] = np.arange(edge - 1) % CLASSES
    many = words + 1 > edge

    def count_pairs(group, before=None):
        """Count pairs of leading words and classes of others; with the classes ``before``, what has changed since."""
        pairs = np.zeros((size, size), np.int64)
        if many:
            shared = context.broadcast((group, before))

            def count(batches):
                group, before = shared.value
                pairs, moved = np.zeros(size * size), None if before is None else group != before
                for words, spans, near, after, times in _runs(batches, BLOCK):
                    word = np.repeat(words, spans)
                    # Two words of blocks both have the other as a neighbour.
                    once = (after == 1) | (near < edge)
                    if before is not None:
                        once &= np.repeat(moved[words], spans) | moved[near]
                    word, near, after, times = word[once], near[once].astype(np.int64), after[once], times[once]
                    for classes, sign in ((group, 1.0), (before, -1.0)):
                        if classes is not None and len(word):
                            own = edge + classes[word].astype(np.int64)
                            code = np.where(near < edge, near, edge + classes[near].astype(np.int64))
                            pairs += np.bincount(np.where(after == 1, own * size + code, code * size + own), sign * times, size * size)
                seen = np.flatnonzero(pairs)
                for i in range(0, len(seen), 100_000):
                    part = seen[i:i + 100_000]
                    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(pairs[part].astype(np.int64))], ["pair", "n"])

            # At most size * size rows, whatever the corpus.
            found = blocks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
            shared.destroy()
            pairs.reshape(-1)[found["pair"].to_numpy()] = found["n"].to_numpy()
        return pairs

    def best_moves(group, between):
        # The log-likelihood of a neighbour of each class, before or after, in each class of the word.
        after = np.log(between[:CLASSES] + 1) - np.log(between[:CLASSES].sum(1, keepdims=True) + 1)
        before = np.log(between[:, :CLASSES] + 1) - np.log(between[:, :CLASSES].sum(0, keepdims=True) + 1)
        shared = context.broadcast((group, np.concatenate([before, after.T])))

        def choose(batches):
            group, weights = shared.value
            columns = len(weights)
            # Many words have two neighbours only, and share their best class with all that have two of the same classes.
            both = (weights[:, None] + weights).reshape(-1, CLASSES)
            best = both.argmax(1)
            for words, spans, near, after, times in _runs(batches, 20_000):
                column = group[near] + after.astype(np.int64) * ALL_CLASSES
                old, new, gains = group[words], np.empty(len(words), np.int64), np.empty(len(words))
                kept = np.minimum(old, CLASSES - 1)
                start = np.cumsum(spans, dtype=np.int64) - spans
                two = spans == 2
                two[two] = times[start[two]] == times[start[two] + 1]
                pair = column[start[two]] * columns + column[start[two] + 1]
                new[two] = best[pair]
                gains[two] = both[pair, new[two]] - both[pair, kept[two]]
                more = ~two
                place, among = np.repeat(np.arange(more.sum()), spans[more]), np.repeat(more, spans)
                seen = np.bincount(place * columns + column[among], times[among], more.sum() * columns)
                score, at = seen.reshape(-1, columns) @ weights, np.arange(more.sum())
                new[more] = score.argmax(1)
                gains[more] = score[at, new[more]] - score[at, kept[more]]
                moved = (new != old) & ((old >= CLASSES) | (gains > 1e-9))
                yield pa.RecordBatch.from_arrays([pa.array([words[moved].tobytes()]), pa.array([new[moved].astype(np.uint8).tobytes()])], ["words", "classes"])

        found = blocks.mapInArrow(choose, "words binary, classes binary").toArrow()
        shared.destroy()
        return tuple(np.frombuffer(b"".join(found[c].to_pylist()), kind) for c, kind in (("words", np.uint32), ("classes", np.uint8)))

    def exchanged(group, pairs):
        start = np.concatenate([group[:edge], np.arange(ALL_CLASSES)]).astype(np.int64)
        # Leading words come first, the end of a text after them.
        order = np.append(np.arange(1, size), 0)
        start[order] = exchange_clusters(pairs[np.ix_(order, order)], edge - 1, group=start[order])
        group = group.copy()
        group[:edge] = start[:edge]
        between = np.zeros((ALL_CLASSES, ALL_CLASSES))
        np.add.at(between, (start[:, None], start[None, :]), pairs)
        return group, between

    pairs = count_pairs(group)
    pairs[:edge, :edge] += fixed
    group, between = exchanged(group, pairs)
    random = np.random.default_rng(0)
    while many:
        moving, classes = best_moves(group, between)
        if not len(moving):
            break
        order = random.permutation(len(moving))
        moving, classes = moving[order], classes[order]
        first = bool((group == WAITING).any())
        while len(moving):
            tried = group.copy()
            tried[moving] = classes
            counted = pairs + count_pairs(tried, group)
            tried, table = exchanged(tried, counted)
            if first or likelihood(table) > likelihood(between):
                break
            moving, classes = moving[:len(moving) // 2], classes[:len(moving) // 2]
        if not len(moving):
            break
        group, between, pairs = tried, table, counted
    return group, between


@dataclass
class ClassModel:
    """What tasks need to score texts: words with counts and classes, and transitions."""

    numbers: Numbers
    counts: np.ndarray  # of the frequent words, which come first
    few: np.ndarray  # counts of all other words
    group: np.ndarray  # the class of each training word
    sizes: np.ndarray  # tokens of each class
    transition: np.ndarray  # log10 P(class | class before it); behind the classes come unknown words by length
    tokens: int
    types: int
    aside: float  # what each known word leaves to unknown ones

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """How often each word is in the training texts."""
        first = len(self.counts)
        return np.where(numbers < first, self.counts[np.minimum(numbers, first - 1)], self.few[np.maximum(numbers - first, 0)])


def _number_rare(rare: DataFrame, known: Lookup, others: int, most: int) -> tuple[DataFrame, Numbers, np.ndarray, np.ndarray]:
    """Give numbers to the words that are not in ``known``: the bits for it, the numbers, and counts and lengths by number.

    There are ``others`` of them, each at most ``most`` times in the texts.
    """
    few, lengths = np.zeros(max(1, others), np.min_scalar_type(most)), np.zeros(others, np.uint8)
    if not others:
        placed = rare.limit(0)
        return placed, Numbers(known, placed), few, lengths
    part = F.pmod(F.shiftrightunsigned("key", 40), F.lit(-(-others // NUMBERED)).cast("long"))
    placed = materialize(rare.select("key", part.alias("part")).groupBy("part").applyInArrow(_place_keys, "part long, levels array<binary>"), "word-numbers")
    numbers = Numbers(known, placed)
    shared = rare.sparkSession.sparkContext.broadcast(numbers)

    def describe(batches):
        for batch in batches:
            key, length, n = (batch.column(c).to_numpy() for c in ("key", "length", "n"))
            at = shared.value(key.view(np.uint64)) - len(known.keys)
            yield pa.RecordBatch.from_pylist([{"at": at.astype(np.uint32).tobytes(), "n": n.astype(few.dtype).tobytes(), "length": length.astype(np.uint8).tobytes()}])

    found = rare.mapInArrow(describe, "at binary, n binary, length binary").toArrow()
    at, n, length = (np.frombuffer(b"".join(found[c].to_pylist()), kind) for c, kind in (("at", np.uint32), ("n", few.dtype), ("length", np.uint8)))
    few[at], lengths[at] = n, length
    return placed, numbers, few, lengths


def train(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Count words and bigrams over all of ``texts`` (column ``text``, binary) and cluster all words.

    Gives the model and the table of word counts (``key, length, n``).
    """
    counts = materialize(texts.mapInArrow(_count_words, "key long, length long, n long")
                         .groupBy("key").agg(F.first("length").alias("length"), F.sum("n").alias("n")), "word-counts")
    stats = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("n") == 1, 1)), F.sum(F.when(F.col("n") == 2, 1)),
                       F.sum(F.when(F.col("key") == END, F.col("n")))).first()
    tokens, types, once, twice, ends = (int(x or 0) for x in stats)
    aside = (once + 0.5) / (once + 2 * twice + 1)
    words = counts.where(F.col("key") != END)
    top = words.orderBy(F.desc("n"), "key").limit(CARRIED).toArrow()
    keys = np.append(np.uint64(END), top["key"].to_numpy().view(np.uint64))
    n = np.append(ends, top["n"].to_numpy())
    known, others = Lookup(keys), max(0, types - 1 - len(top))
    last, key = int(n[-1]), int(keys.view(np.int64)[-1])
    rare = words.where((F.col("n") < last) | ((F.col("n") == last) & (F.col("key") > key)))
    placed, numbers, few, lengths = _number_rare(rare, known, others, last)
    fixed, blocks = _neighbours(texts, known, placed, min(LEADING, len(top)), tokens)
    group, between = cluster_words(fixed, blocks, len(top) + others)

    share = (between.sum(0) + 1) / (between.sum() + ALL_CLASSES)
    transition = (between + PRIOR * share) / (between.sum(1, keepdims=True) + PRIOR)
    sizes = np.maximum(between.sum(0), 1)

    # An unknown word may be of any class, as known ones of its length are.
    by_length = np.zeros((LENGTHS, ALL_CLASSES), np.int64)
    np.add.at(by_length, (top["length"].to_numpy(), group[1:len(keys)]), 1)
    np.add.at(by_length, (lengths, group[len(keys):]), 1)
    kinds = by_length + 1 / ALL_CLASSES
    transition = np.concatenate([transition, kinds / kinds.sum(1, keepdims=True) @ transition])
    transition = np.log10(np.concatenate([transition, transition @ (aside * kinds / sizes).T], 1))
    return ClassModel(numbers, n, few, group, sizes, transition, tokens, types, aside), counts


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the documents for which the column ``held_out`` is false, and score all of them.

    Tokens are words with A-Z lower-cased, and one end per text. A text's probability is the
    product, over its tokens, of the chance of the token's class after the class before it and of
    the token within its class. Every training word has a class by the words around it. Unknown
    words may be of any class, in the proportions of known words of their length, and share what is
    set aside from the counts of these. ``base_score`` is the smoothed unigram log10 probability.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``,
    one row per input row. Null texts count as empty and have one token. Other columns are ignored;
    with nothing to learn from, all words are unknown; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, counts = train(texts.where("not held_out").select("text"))
    shared = spark.sparkContext.broadcast(model)
    base = model.tokens + 0.5 * (model.types + 1)
    word = pa.struct([(c, pa.int64()) for c in ("key", "length", "at", "before", "after")])

    def run(batches):
        model, number = shared.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            places, sizes, keys, length = coded(batch.column("text"))
            at = np.maximum(model.numbers(keys), 0)
            n, group = model.count(at), model.group[at].astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            # All words of the training texts are known. Others may be, if they are not frequent; they are looked up later.
            learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            sure = learnt[row] | (model.numbers.known(keys) >= 0)[places]
            classes = np.where(sure, group[places], -1)
            before = np.append(ENDS, classes[:-1])
            own = np.log10(np.maximum(n - np.where(keys == END, 0, model.aside), 1e-9) / model.sizes[group])
            chance = np.where(sure, own[places] + np.where(before >= 0, model.transition[before, classes], 0.0), 0.0)
            sums = [np.add.reduceat(np.where(sure, x, 0), np.cumsum(sizes) - sizes) for x in ((n > 0).astype(np.int64)[places], np.log10((n + 0.5) / base)[places], chance)]
            rare = np.flatnonzero(~sure)
            columns = (keys[places[rare]].view(np.int64), length[places[rare]], rare, before[rare], classes[rare + 1])
            ends = np.append(0, np.cumsum(np.bincount(row[rare], minlength=len(sizes))))
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(word)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(number + np.arange(len(sizes))), pa.array(sizes), *map(pa.array, sums), found],
                ["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rare"])
            number += len(sizes)

    scored = materialize(texts.mapInArrow(
        run, f"doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, row long, n_tokens long, n_known long, base_score double, "
        "score double, rare array<struct<key: long, length: long, at: long, before: long, after: long>>"), "scored")

    def finish(batches):
        model = shared.value
        for batch in batches:
            found = batch.column("words")
            row = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            key, length, at, before, after, n = (c.to_numpy() for c in found.flatten().flatten())
            order = np.lexsort((at, row))
            row, key, length, before, after, n = (c[order] for c in (row, key, length, before, after, n))
            known = n > 0
            group = model.group[np.where(known, model.numbers(key.view(np.uint64)), 0)].astype(np.int64)
            own = np.where(known, group, ALL_CLASSES + length)
            chance = np.where(known, np.log10(np.maximum(n - model.aside, 1e-9) / model.sizes[group]), 0.0)
            # The word before may be one of these too; then it is the one before in order.
            chance += model.transition[np.where(before >= 0, before, np.roll(own, 1)), own]
            chance += np.where(after >= 0, model.transition[own, after], 0.0)
            sums = [np.bincount(row, x, batch.num_rows) for x in (known, np.log10((n + 0.5) / base), chance)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                                             ["row", "more_known", "more_base", "more_score"])

    # Words of other texts that are not frequent meet their counts in a join.
    zero = F.lit(0).cast("long")
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("key", "n"), F.col("word.key") == F.col("key"), "left")
            .groupBy("row").agg(F.collect_list(F.struct("word.*", F.coalesce("n", zero).alias("n"))).alias("words"))
            .mapInArrow(finish, "row long, more_known long, more_base double, more_score double"))
    whole = scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
    return whole.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable is each document, judged by four fifths of the corpus?"""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(documents(spark, folder), fold == 1)
