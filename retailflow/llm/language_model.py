"""Scoring texts with a hierarchical Pitman-Yor language model.

Every text is a restaurant of a Chinese restaurant process, whose customers are
its words so far (A-Z lower-cased), so a word used before is expected again.  Its
parent is the restaurant of the word before, whose customers are the words and
ends that follow that word in the training texts; a text begins as if after an
end.  All those share one parent, whose customers are all words and ends of the
training texts, with a table for each.  Its tables are named by a hierarchy that
spells: it predicts each byte of a word from up to three bytes before, and has
seen every word of the corpus once, so that common words do not drown the
spelling of rare ones.  There every context is a restaurant whose parent is the
context without its oldest byte.

Words that make up less than a given share of all tokens form one class: they
follow and precede other words as one, and are told apart by their own counts.
So every pair of neighbouring words is counted, and a pair is a small number.

Seating is sampled by Gibbs sweeps, for the words after a word as for the bytes
after bytes, and the predictions of several sweeps are averaged.  Chance depends
on the pair and the sweep alone, so a score does not depend on how the corpus is
divided among tasks.

Words and pairs grow with the corpus and stay in Spark.  Each task holds the
frequent words (bounded by their share) and the commonest pairs; every other
word or pair is looked up in one join, as a key and a weight.  The spelling
hierarchy is bounded by the number of four-byte strings.  Counts cover all
training documents.

Beside the model's score each text gets a plain unigram score with added halves.

Defined results for odd input: a null or empty text is one end token; without
training documents every prediction is uniform; repeated ids and rows without an
id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.hashing import CHUNK_BYTES, SOLID, Words, chunks, mix, split_words, text_bytes
from retailflow.sources.tables import materialize, table_path

ORDER = 3
SPACE, END = 32, 10  # neither occurs inside a word
END_WORD = np.uint64(0)  # stands for a text's end among the hashes of words
NUMBER_BITS = 21  # of the number of a frequent word; two numbers make a pair
WORD_KEY = np.uint64(1 << 63)  # marks a word's hash among the keys looked up
LN_10 = np.log(10)
DOCUMENT_KEY = 1 << 62  # marks a document's row; pairs are smaller
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Settings:
    """discount and strength of the spelling restaurants, and of those of single texts; Gibbs sweeps, of
    which the first ``burn_in`` are not averaged, for spelling and (``pair_``) for words after words; frequent:
    the least share of all tokens that makes a word a context of its own; common_pairs: at most how many
    pairs of words have their counts in every task."""

    discount: float = 0.5
    strength: float = 1.0
    text_discount: float = 0.9
    text_strength: float = 10.0
    sweeps: int = 6
    burn_in: int = 2
    pair_sweeps: int = 3
    pair_burn_in: int = 1
    frequent: float = 2.0 ** -20
    common_pairs: int = 1 << 21


def spell(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes a model reads (each word with an end, each text with an end), and where words begin and texts end."""
    size = words.ends - words.starts
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    begin = np.cumsum(size + 1) - size - 1 + text
    ends = np.cumsum(words.counts) + np.concatenate([[0], np.cumsum(size)])[np.cumsum(words.counts)] + np.arange(len(words.counts))
    out = np.full(int(size.sum()) + len(size) + len(words.counts), SPACE, np.uint8)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(begin, size) + step] = _LOWER[data[np.repeat(words.starts, size) + step]]
    out[ends] = END
    return out, begin, ends


def grams(spelt: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one number; a text begins as if after ends."""
    out = spelt.astype(np.uint32)
    first = np.concatenate([[0], ends[:-1] + 1])
    for back in range(1, ORDER + 1):
        before = np.concatenate([np.full(back, END, np.uint8), spelt[:-back]])[:len(spelt)]
        for k in range(back):
            near = first + k
            before[near[near <= ends]] = END
        out |= before.astype(np.uint32) << np.uint32(8 * back)
    return out


def alone(words: Words, which: np.ndarray) -> Words:
    """Some of the words, each as a text of its own."""
    return Words(words.hashes[which], np.ones(len(which), np.int64), words.starts[which], words.ends[which])


def with_ends(values: np.ndarray, counts: np.ndarray, ends) -> np.ndarray:
    """Values of the words of several texts, each text followed by the value of its end."""
    return np.insert(values, np.cumsum(counts), ends)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, word, n): the words of training texts in small letters; an end is an empty word."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        for first, last in chunks(bounds, 4 * CHUNK_BYTES):
            words = split_words(data, bounds[first:last + 1], SOLID)
            key, where, n = np.unique(words.hashes, return_index=True, return_counts=True)
            size = words.ends[where] - words.starts[where]
            offsets = np.concatenate([[0], np.cumsum(size)])
            at = np.repeat(words.starts[where] - offsets[:-1], size) + np.arange(offsets[-1])
            text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(key), [
                None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[at]])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(key, END_WORD).view(np.int64)), pa.concat_arrays([text, pa.array([b""])]),
                 pa.array(np.append(n, last - first))], ["key", "word", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, n): strings of up to four bytes of distinct words, each spelt once."""
    for batch in batches:
        spelt, ends, empty = spell_alone(batch.column(0))
        keys = grams(spelt, ends)
        gram, n = np.unique(np.delete(keys, ends[~empty]), return_counts=True)  # only an end itself ends a text
        yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int64)), pa.array(n)], ["gram", "n"])


def spell_alone(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes a model reads for words that each are a text, where these end, and which are empty."""
    words = words.cast(pa.large_binary())
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8) if bounds[-1] else np.zeros(0, np.uint8)
    empty = bounds[1:] == bounds[:-1]
    held = Words(np.zeros((~empty).sum(), np.uint64), (~empty).astype(np.int64), bounds[:-1][~empty], bounds[1:][~empty])
    spelt, _, ends = spell(data, held)
    return spelt, ends, empty


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted array, and which of them it holds."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), max(len(sorted_keys) - 1, 0))
    return at, sorted_keys[at] == keys if len(sorted_keys) else np.zeros(len(keys), bool)


def pair_up(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and ends, their numbers among the frequent ones, and those of what stands before.

    Numbers start at 1; 0 is the class of all other words.
    """
    hashes = with_ends(words.hashes, words.counts, END_WORD)
    at, held = _find(frequent, np.append(END_WORD, hashes))
    numbers = np.where(held, at + 1, 0)
    return hashes, numbers[1:], numbers[:-1]


def _count_pairs(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(pair, n): counts of words and ends with what stands before them."""
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            for first, last in chunks(bounds, 8 * CHUNK_BYTES):
                _, word, before = pair_up(split_words(data, bounds[first:last + 1], SOLID), frequent.value)
                pair, n = np.unique(before << NUMBER_BITS | word, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])
    return run


def _seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sat down; ``fresh`` is the weight of a new table.

    Customers come in parties of an eighth of those seated, one by one at first.
    """
    tables, seated = np.minimum(customers, 1).astype(np.float64), np.minimum(customers, 1).astype(np.float64)
    todo = np.flatnonzero(customers > 1)
    while len(todo):
        party = np.minimum(np.maximum(seated[todo] // 8, 1), customers[todo] - seated[todo])
        new = fresh[todo] / (fresh[todo] + seated[todo] - discount * tables[todo])
        tables[todo] += rng.binomial(party.astype(np.int64), new)
        seated[todo] += party
        todo = todo[seated[todo] < customers[todo]]
    return tables


class Speller:
    """Averaged predictions of the model: a table of log10 probabilities per context and byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, settings: Settings = Settings()):
        rng = np.random.default_rng(0)
        d, s = settings.discount, settings.strength
        codes = [np.unique(keys.astype(np.int64) & (1 << 8 * (k + 1)) - 1) for k in range(ORDER + 1)]
        contexts = [np.unique(c >> 8) for c in codes]
        room = [np.searchsorted(x, c >> 8) for x, c in zip(contexts, codes)]
        up = [None, *[np.searchsorted(codes[k - 1], codes[k] & (1 << 8 * k) - 1) for k in range(1, ORDER + 1)]]
        above = [None, *[np.searchsorted(contexts[k - 1], contexts[k] & (1 << 8 * (k - 1)) - 1) for k in range(1, ORDER + 1)]]
        self.letters = np.unique(codes[0])
        column = np.searchsorted(self.letters, codes[0])
        columns = [np.searchsorted(self.letters, c & 255) for c in codes]
        order = np.argsort(keys)
        data = counts[order].astype(np.float64)
        tables = [np.ones(len(c)) for c in codes]
        total = [np.zeros((len(x), len(self.letters) + 1)) for x in contexts]  # the last column: bytes never seen
        for sweep in range(settings.sweeps):
            guess = self._predict(tables, data, up, room, d, s)
            guests = data
            for k in range(ORDER, -1, -1):
                busy = np.bincount(room[k], tables[k], len(contexts[k]))
                base = guess[k - 1][up[k]] if k else np.full(len(codes[0]), 1 / 256)
                tables[k] = _seat(guests, (s + d * busy[room[k]]) * base, d, rng)
                guests = np.bincount(up[k], tables[k], len(codes[k - 1])) if k else None
            if sweep < settings.burn_in:
                continue
            lower = np.full((1, len(self.letters) + 1), 1 / 256)
            for k, (own, c) in enumerate(zip(room, self._guests(tables, data, up))):
                all_ = np.bincount(own, c, len(contexts[k]))
                busy = np.bincount(own, tables[k], len(contexts[k]))
                now = ((s + d * busy) / (s + all_))[:, None] * (lower[above[k]] if k else lower)
                now[own, columns[k]] += (c - d * tables[k]) / (s + all_[own])
                total[k] += now
                lower = now
        n = max(1, settings.sweeps - settings.burn_in)
        if not len(keys):
            total[0] = np.full((1, 1), n / 256)
        self.logs = np.log10(np.concatenate(total) / n).astype(np.float32)
        self.column = np.full(256, len(self.letters), np.int64)
        self.column[self.letters] = column
        # Every context's row; one never seen is read in its longest known part.
        size = len(self.letters) + 1
        starts = np.cumsum([0, *map(len, contexts)])
        self.row = np.zeros(size ** ORDER, np.int32)
        for k in range(1, ORDER + 1):
            place = sum(self.column[contexts[k] >> 8 * j & 255] * size ** j for j in range(k))
            self.row.reshape(-1, size ** k)[:, place] = starts[k] + np.arange(len(contexts[k]))

    @staticmethod
    def _guests(tables, data, up):
        """Customers at every level: observations at the leaves, tables of the children above."""
        return [*[np.bincount(up[k + 1], tables[k + 1], len(tables[k])) for k in range(ORDER)], data]

    def _predict(self, tables, data, up, room, d, s):
        out = []
        for k, c in enumerate(self._guests(tables, data, up)):
            n = room[k].max(initial=-1) + 1
            all_, busy = np.bincount(room[k], c, n)[room[k]], np.bincount(room[k], tables[k], n)[room[k]]
            base = out[k - 1][up[k]] if k else 1 / 256
            out.append((c - d * tables[k] + (s + d * busy) * base) / (s + all_))
        return out

    def read(self, spelt: np.ndarray, begin: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 of the probability of spelling each word, and of each text's end."""
        g, size = grams(spelt, ends), len(self.letters) + 1
        place = sum(self.column[g >> np.uint32(8 * (j + 1)) & np.uint32(255)] * size ** j for j in range(ORDER))
        logs = self.logs[self.row[place], self.column[spelt]].astype(np.float64)
        at = np.sort(np.concatenate([begin, ends]))
        sums = np.add.reduceat(logs, at)
        is_end = spelt[at] == END
        return sums[~is_end], sums[is_end]


def _discount(once: int, twice: int) -> float:
    return (once + 0.5) / (once + 2 * twice + 1)


def seat_in_texts(words: Words, discount: float, strength: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each text's own restaurant says, word by word, from the words before.

    Returns for every word the weight of its own table and that of asking the
    parent, and for every text the parent's weight at its end.
    """
    n = len(words.hashes)
    text, place = np.repeat(np.arange(len(words.counts)), words.counts), np.arange(n)
    order = np.lexsort((words.hashes, text))
    first = np.ones(n, bool)
    first[1:] = (np.diff(text[order]) != 0) | (words.hashes[order][1:] != words.hashes[order][:-1])
    earlier, is_new = np.empty(n, np.int64), np.empty(n, bool)
    earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    is_new[order] = first
    tables = np.concatenate([[0], np.cumsum(is_new)])
    bounds = np.concatenate([[0], np.cumsum(words.counts)])
    guests = place - bounds[text]
    own = np.maximum(earlier - discount, 0) / (strength + guests)
    parent = (strength + discount * (tables[:-1] - tables[bounds[text]])) / (strength + guests)
    return own, parent, (strength + discount * np.diff(tables[bounds])) / (strength + words.counts)


def seat_pairs(pair: np.ndarray, n: np.ndarray, fresh: np.ndarray, discount: float, sweep: int) -> np.ndarray:
    """Tables that n customers of each pair take; ``fresh`` is the weight of a new table.

    Customers come in parties of an eighth of those seated, one by one at first.
    A party takes as many tables as expected, rounded up or down by chance.
    """
    tables = np.ones(len(n))
    seated = np.ones(len(n))
    todo = np.flatnonzero(n > 1)
    chance = mix(pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(sweep))
    while len(todo):
        party = np.minimum(np.maximum(seated[todo] // 8, 1), n[todo] - seated[todo])
        new = fresh[todo] / (fresh[todo] + seated[todo] - discount * tables[todo])
        chance[todo] = mix(chance[todo] + np.uint64(1))
        tables[todo] += np.floor(party * new + chance[todo] / 2.0 ** 64)
        seated[todo] += party
        todo = todo[seated[todo] < n[todo]]
    return tables


@dataclass(frozen=True)
class Contexts:
    """What tasks know of the words after each frequent word (row 0: after any other word).

    words: probability of every frequent word by itself, and (0) of all others together;
    guests, tables: customers and, sweep by sweep, tables of each context.
    """

    words: np.ndarray
    guests: np.ndarray
    tables: list[np.ndarray]
    discount: float
    strength: float

    def sample(self, pair: np.ndarray, n: np.ndarray, sweep: int) -> np.ndarray:
        before, word = pair >> NUMBER_BITS, pair & (1 << NUMBER_BITS) - 1
        fresh = (self.strength + self.discount * self.tables[sweep][before]) * self.words[word]
        return seat_pairs(pair, n, fresh, self.discount, sweep)

    def seats(self, pair: np.ndarray, n: np.ndarray, burn_in: int) -> np.ndarray:
        """Customers of each pair less the discount of its tables, on average over the sweeps that count."""
        kept = range(burn_in, len(self.tables) - 1)
        return n - self.discount * sum(self.sample(pair, n, k) for k in kept) / len(kept)

    def new(self, burn_in: int) -> np.ndarray:
        """Weight of asking the parent, on average over the same sweeps."""
        return self.strength + self.discount * np.mean(self.tables[burn_in + 1:], axis=0)


def _by_context(column: str) -> Column:
    return F.shiftright(column, NUMBER_BITS).alias("before")


def _filled(rows: DataFrame, size: int) -> np.ndarray:
    """A column of numbers by context, from at most ``size`` rows (before, number)."""
    table, out = rows.toArrow(), np.zeros(size)
    out[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return out


def seat_all_pairs(pairs: DataFrame, words: np.ndarray, settings: Settings) -> tuple[DataFrame, Contexts]:
    """The pairs (pair, n) with their seats, after Gibbs sweeps over all contexts."""
    size, spark = len(words), pairs.sparkSession
    times = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    per_context = lambda value: _filled(pairs.groupBy(_by_context("pair")).agg(value), size)
    contexts = Contexts(words, per_context(F.sum("n")), [per_context(F.count("n"))], _discount(*times), settings.strength)
    for sweep in range(settings.pair_sweeps):
        shared = spark.sparkContext.broadcast(contexts)  # bounded by the share of frequent words

        def run(batches: Iterator[pa.RecordBatch], shared=shared, sweep=sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pair, n = (batch.column(c).to_numpy() for c in ("pair", "n"))
                before, where = np.unique(pair >> NUMBER_BITS, return_inverse=True)
                tables = np.bincount(where, shared.value.sample(pair, n, sweep), len(before))
                yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(tables)], ["before", "tables"])

        taken = pairs.mapInArrow(run, "before long, tables double").groupBy("before").agg(F.sum("tables"))
        contexts.tables.append(_filled(taken, size))
    shared = spark.sparkContext.broadcast(contexts)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = (batch.column(c).to_numpy() for c in ("pair", "n"))
            seats = shared.value.seats(pair, n, settings.pair_burn_in).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.select(["pair", "n"]).columns, pa.array(seats)], ["pair", "n", "seats"])

    return materialize(pairs.mapInArrow(seat, "pair long, n long, seats float")), contexts


@dataclass(frozen=True)
class Model:
    """Everything that tasks hold to score texts."""

    speller: Speller
    frequent: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray  # of the frequent words, from number 1 on
    contexts: Contexts
    common_pairs: np.ndarray
    common_seats: np.ndarray
    after_rare: np.ndarray  # seats of the class of other words in each context
    total: int
    spelt_weight: float  # of a new word among all tokens
    weight: float  # of the plain unigram score
    settings: Settings

    def spellings(self, data: np.ndarray, words: Words, asked: np.ndarray) -> np.ndarray:
        """Log10 of the probability of spelling the asked words; each distinct one is spelt once."""
        _, where, back = np.unique(words.hashes[asked], return_index=True, return_inverse=True)
        return self.speller.read(*spell(data, alone(words, asked[where])))[0][back]

    def score(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, ...]:
        """Score, unigram score, and known words of each text, and what must be looked up: text, key and gain.

        A token of probability p without a looked-up count c has ``p * (1 + 10 ** gain * c)`` with it.
        """
        n, st = len(words.counts), self.settings
        text = np.repeat(np.arange(n), words.counts + 1)
        own, parent, parent_at_end = seat_in_texts(words, st.text_discount, st.text_strength)
        own, parent = with_ends(own, words.counts, 0.0), with_ends(parent, words.counts, parent_at_end)
        hashes, word, before = pair_up(words, self.frequent)
        guests = self.contexts.guests[before] + self.contexts.strength
        new = self.contexts.new(st.pair_burn_in)[before] / guests
        often = word > 0
        pair = before << NUMBER_BITS | word
        at, held = _find(self.common_pairs, pair)
        seats = np.where(held, self.common_seats[at] if len(at) and len(self.common_seats) else 0.0, 0.0)
        expected = new * self.contexts.words[word] + np.where(often, seats, self.after_rare[before]) / guests
        # Other words share their class's probability by their own counts and spelling.
        rare = np.flatnonzero(~often)
        is_word = np.ones(len(hashes), bool)
        is_word[np.cumsum(words.counts + 1) - 1] = False
        number = np.cumsum(is_word) - 1  # of each token among the words
        spelt = np.full(len(rare), self.speller.read(np.full(1, END, np.uint8), np.zeros(0, np.int64), np.zeros(1, np.int64))[1][0])
        spelt[is_word[rare]] = self.spellings(data, words, number[rare[is_word[rare]]])
        part = expected[rare] / self.contexts.words[0] * parent[rare]
        expected[rare] = 0.0
        plain = own + parent * expected
        with np.errstate(divide="ignore"):  # long words are spelt with probabilities below any number's range
            log = np.log10(plain)
            log[rare] = np.logaddexp(log[rare] * LN_10, (np.log10(part * self.spelt_weight) + spelt) * LN_10) / LN_10
        gain = np.log10(parent / guests) - log
        gain[rare] = np.log10(part / (self.total + st.strength)) - log[rare]
        keys = np.where(often, pair, (hashes | WORD_KEY).view(np.int64))
        asked = ~often | ~held
        base = np.log10((np.where(often, self.counts[word - 1] if len(self.counts) else 0, 0) + 0.5) / self.weight)
        return (np.bincount(text, log, n), np.bincount(text, base, n), np.bincount(text[often], minlength=n),
                text[asked], keys[asked], gain[asked].astype(np.float32))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with its sums, and one per token that must be looked up."""
        model = shared.value
        for batch in batches:
            row = batch.column("row").to_numpy()
            data, bounds = text_bytes(batch.column("text"))
            for first, last in chunks(bounds):
                words = split_words(data, bounds[first:last + 1], SOLID)
                score, base, known, text, keys, gain = model.score(data, words)
                rows = row[first:last]
                sums = pa.StructArray.from_arrays(
                    [batch.column("id").slice(first, last - first), batch.column("training").slice(first, last - first),
                     pa.array(words.counts + 1), pa.array(known), pa.array(base), pa.array(score)],
                    ["id", "training", "n_tokens", "known", "base", "score"])
                names = ["row", "key", "gain", "sums"]
                yield pa.RecordBatch.from_arrays(  # a key that no table holds, so that these rows spread as well
                    [pa.array(rows), pa.array(DOCUMENT_KEY | rows), pa.nulls(len(rows), pa.float32()), sums], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[text]), pa.array(keys), pa.array(gain), pa.nulls(len(text), sums.type)], names)
    return run


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                settings: Settings = Settings()) -> DataFrame:
    """Model and unigram scores of every document; the model learns from those where ``training`` holds."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    learnt = texts.where("training").select("text")
    vocabulary = materialize(learnt.mapInArrow(_count_words, "key long, word binary, n long")
                             .groupBy("key", "word").agg(F.sum("n").alias("n")).where("n > 0"))
    spelling = (vocabulary.select("word").mapInArrow(_count_grams, "gram long, n long")
                .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())  # at most one row per four bytes
    speller = Speller(spelling["gram"].to_numpy(), spelling["n"].to_numpy(), settings)
    size = vocabulary.agg(F.count("n").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                          F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    total, discount = size["n"], _discount(size["once"], size["twice"])
    spelt_weight = (settings.strength + discount * size["words"]) / (total + settings.strength)
    is_frequent = F.col("n") >= settings.frequent * total
    table = vocabulary.where(is_frequent).toArrow()  # bounded by the share
    order = np.argsort(table["key"].to_numpy().view(np.uint64))
    frequent, counts = table["key"].to_numpy().view(np.uint64)[order], table["n"].to_numpy()[order]
    spelt, ends, empty = spell_alone(table["word"].combine_chunks().take(pa.array(order)) if len(order) else pa.array([], pa.binary()))
    chances = np.empty(len(order))
    if len(order):
        begins = np.concatenate([[0], ends[:-1] + 1])[~empty]
        chances[~empty], at_end = speller.read(spelt, begins, ends)
        chances[empty] = at_end[empty]
        chances = 10 ** chances
    chances = np.maximum(counts - discount, 0) / (total + settings.strength) + spelt_weight * chances
    words = np.concatenate([[max(1 - chances.sum(), 1e-12)], chances])
    shared = spark.sparkContext.broadcast(frequent)
    pairs = materialize(learnt.mapInArrow(_count_pairs(shared), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    pairs, contexts = seat_all_pairs(pairs, words, settings)
    after_rare = _filled(pairs.where(F.col("pair").bitwiseAND((1 << NUMBER_BITS) - 1) == 0).select(_by_context("pair"), "seats"), len(words))
    # Pairs seen equally often are all common or all not.
    often = {r["n"]: r["pairs"] for r in pairs.groupBy("n").agg(F.count("pair").alias("pairs")).collect()}
    least, room = max(often, default=0) + 1, settings.common_pairs
    for n in sorted(often, reverse=True):
        room -= often[n]
        if room < 0:
            break
        least = n
    common = pairs.where(F.col("n") >= least).select("pair", "seats").toArrow()
    order = np.argsort(common["pair"].to_numpy())
    model = spark.sparkContext.broadcast(Model(
        speller, frequent, counts, contexts, common["pair"].to_numpy()[order], common["seats"].to_numpy()[order], after_rare,
        total, spelt_weight, total + 0.5 * (size["words"] + 1), settings))
    scored = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _score(model), "row long, key long, gain float, sums struct<id:long,training:boolean,n_tokens:long,known:long,base:double,score:double>")
    word_key = F.col("key").bitwiseOR(F.lit(-1 << 63))
    counted = (vocabulary.where(~is_frequent).select(word_key.alias("key"), F.col("n").cast("float").alias("held"))
               .union(pairs.where(F.col("n") < least).select("pair", "seats")))
    is_word, held = F.col("key") < 0, F.col("held")
    seats = F.when(is_word, F.greatest(held - discount, F.lit(0.0))).otherwise(held)
    factor = F.col("gain") + F.log10(seats)
    gained = F.when(factor > 15, factor).otherwise(F.log10(1 + F.pow(F.lit(10.0), factor)))  # a one more or less is lost beyond
    found = scored.join(counted, "key", "left").select(
        "row", "sums", gained.alias("gained"),
        F.when(is_word, F.log10((held + 0.5) / 0.5)).alias("base"), F.when(is_word & held.isNotNull(), 1).alias("known"))
    plus = lambda a, b: F.sum(a) + F.coalesce(F.sum(b), F.lit(0))
    return found.groupBy("row").agg(
        F.max("sums.id").alias(doc_id), (~F.max("sums.training")).alias("held_out"), F.sum("sums.n_tokens").alias("n_tokens"),
        plus("sums.known", "known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("sums.base", "base").alias("base_score"), plus("sums.score", "gained").alias("score")).drop("row")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one in five, by a checksum of its id, is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(spark.read.parquet(table_path(root, "documents")), fold != 1)
