"""Scoring texts with a class-based bigram model.

Every word belongs to a class. The probability of a text is the product, over its words and one
end mark, of P(class | class before) and P(word | class); both are counted in the training texts and
smoothed. Classes come from exchange clustering: a word moves to the class that gains the most
mutual information between neighbouring classes.

Clustering has two steps. The ``TYPES`` most frequent words are exchanged one after the other, until no
move helps, beside all other words, which start in the class of those that end alike. Then every
other training word, however rare, moves to the class that suits its own neighbours best.

Frequent words are sent to the executors with their classes and counts; the others are joined. As the word
*before*, one too rare to be sent counts as the class most common among words that end alike, and so does
a word that training never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_spark.llm.language import remainder
from fleet_spark.llm.text import VISIBLE, annotated, slices, utf8, words
from fleet_spark.operators.ranking import materialize

TYPES = 768
ENDINGS = 255
CLASSES = 40
SENT_WORDS = 2_000_000  # a word is sent if it makes up at least 1 / SENT_WORDS of all tokens, so there are no more
ADDED = 0.1

END = np.uint64(0x5E0F)  # stands for the end mark among word hashes


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and kind of ending of every token, the end marks included, and where each text's tokens begin."""
    hashes, first = words(data, offsets, VISIBLE)
    inside = np.append(VISIBLE[data], False)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | edge[1:]))
    before = np.where(last > 0, data[np.maximum(last - 1, 0)], 32).astype(np.int64)
    ending = ((data[last] | 32).astype(np.int64) * 31 + (before | 32)) % ENDINGS
    return np.insert(hashes, first[1:], END), np.insert(ending, first[1:], ENDINGS), first + np.arange(len(first))


def _counted(batches):
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        parts = [tokens(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])[:2] for i, j in slices(offsets)]
        if not parts:
            continue
        hashes, endings = (np.concatenate(x) for x in zip(*parts))
        kinds, at, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(endings[at]), pa.array(n)], ["word", "ending", "n"])


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each word stands in all texts: its hash ``word``, the kind of its ``ending`` and ``n``."""
    counted = df.select(F.col(text).cast("string")).mapInArrow(_counted, "word long, ending long, n long")
    return materialize(counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Types:
    """Word types: sorted hashes of the words with a type of their own; others follow by ending."""

    own: np.ndarray

    def __len__(self) -> int:
        return len(self.own) + ENDINGS + 1

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        out = len(self.own) + endings
        if len(self.own):
            place = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
            known = self.own[place] == hashes
            out[known] = place[known]
        return out


def _bigrams(df: DataFrame, text: str, types: Types) -> np.ndarray:
    """How often each type follows each other one; a text starts after an end mark."""
    size, end = len(types), len(types) - 1

    def count(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            total = np.zeros(size * size, np.int64)
            for i, j in slices(offsets):
                hashes, endings, first = tokens(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                now = types.of(hashes, endings)
                total += np.bincount(np.concatenate([[end], now[:-1]]) * size + now, minlength=size * size)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    counted = df.select(F.col(text).cast("string")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most one row for each pair of types
    out = np.zeros(size * size, np.int64)
    out[table["pair"].to_numpy()] = table["n"].to_numpy()
    return out.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """Class of each type: moves types between classes while the classes' bigrams become more informative."""
    pairs = pairs.astype(np.float64)
    size = len(pairs)
    often = np.argsort(-pairs.sum(axis=1), kind="stable")
    label = np.empty(size, np.int64)
    label[often] = np.arange(size) % classes
    member = np.eye(classes)[label]
    weight = lambda x: x * np.log(np.maximum(x, 1.0))
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in often:
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            if not after.any() and not before.any():
                continue
            c = label[w]
            after[c] -= own
            before[c] -= own
            table[c] -= after
            table[:, c] -= before
            table[c, c] -= own
            rows, columns = weight(table + after) - weight(table), weight(table + before[:, None]) - weight(table)
            d, both = np.diagonal(table), after + before + own
            gain = rows.sum(axis=1) - np.diagonal(rows) + columns.sum(axis=0) - np.diagonal(columns) + weight(d + both) - weight(d)
            left, right = table.sum(axis=1), table.sum(axis=0)
            gain -= weight(left + after.sum() + own) - weight(left) + weight(right + before.sum() + own) - weight(right)
            new = int(np.argmax(gain)) if gain.max() > gain[c] + 1e-6 else c
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != c:
                member[w, c], member[w, new], label[w] = 0, 1, new
                moved += 1
        if not moved:
            break
    return label


@dataclass
class Lexicon:
    """What a task knows of words: the frequent ones with class and count, and a class for each ending."""

    words: np.ndarray  # sorted hashes, the end mark included
    counts: np.ndarray
    label: np.ndarray
    endings: np.ndarray  # class of words that are not sent

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each word among the sent ones, whether it is one of them, and its class."""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        return place, known, np.where(known, self.label[place], self.endings[endings])

    def before(self, now: np.ndarray) -> np.ndarray:
        """Class before each token of whole texts; the first one follows an end mark."""
        return np.concatenate([self.label[self.words == END], now[:-1]])


def rare(hashes: np.ndarray) -> np.ndarray:
    """Keys of words that are not sent: negative, as sent words go by their place."""
    return (hashes | np.uint64(1 << 63)).view(np.int64)


def _token_rows(df: DataFrame, text: str, work, schema: str) -> DataFrame:
    """Rows that ``work`` makes of the tokens of some texts: one array for each column."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, j in slices(offsets):
                columns = work(*tokens(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])[:2])
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    return df.select(F.col(text).cast("string")).mapInArrow(run, schema)


def neighbours(df: DataFrame, text: str, lexicon: Lexicon, moves: np.ndarray, classes: int) -> DataFrame:
    """For each word that may move, how often it has which classes beside it.

    ``found`` lists codes with counts: the class before, ``classes`` plus the class after, or for words that
    are not sent both at once, which takes one row for a word seen once. A list has a bounded length.
    """

    def count(hashes, endings):
        place, known, now = lexicon.of(hashes, endings)
        before, after = lexicon.before(now), np.append(now[1:], 0)
        sent, other = known & moves[place], ~known
        sides = np.concatenate([place[sent] * 2 * classes + before[sent], (place[sent] * 2 + 1) * classes + after[sent]])
        sides, n = np.unique(sides, return_counts=True)
        both = (2 + before[other]) * classes + after[other]
        return [
            np.concatenate([sides // (2 * classes), rare(hashes[other])]),
            np.concatenate([np.zeros(len(sides), np.int64), endings[other]]),
            np.concatenate([sides % (2 * classes), both]),
            np.concatenate([n, np.ones(len(both), np.int64)]),
        ]

    counted = _token_rows(df, text, count, "word long, ending long, code long, n long")
    summed = counted.groupBy("word", "ending", "code").agg(F.sum("n").alias("n"))
    return summed.groupBy("word", "ending").agg(F.collect_list(F.struct("code", "n")).alias("found"))


def best_classes(found: np.ndarray, old: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that suits each word best, all others staying where they are.

    ``found``: a row per word, its counts by class before and then by class after; ``old``: the classes
    in which ``table``, the bigrams of classes, counts the words.
    """
    classes, at = len(table), np.arange(len(found))
    weight = lambda x: x * np.log(np.maximum(x, 1.0))
    sides = np.concatenate([table, table.T])  # how often a candidate class has each class before and after it
    row, code = np.nonzero(found)
    n = found[row, code]
    cells = sides[code]
    gains = weight(cells + n[:, None]) - weight(cells)
    own = cells[np.arange(len(row)), old[row]]
    gains[np.arange(len(row)), old[row]] = weight(own) - weight(np.maximum(own - n, 0))
    begins = np.searchsorted(row, at)
    total = np.add.reduceat(gains, begins, axis=0)
    for side, sizes in ((found[:, :classes], table.sum(axis=0)), (found[:, classes:], table.sum(axis=1))):
        times = side.sum(axis=1)
        cost = weight(sizes + times[:, None]) - weight(sizes)
        cost[at, old] = weight(sizes[old]) - weight(np.maximum(sizes[old] - times, 0))
        total -= cost
    new = total.argmax(axis=1)
    return np.where(total[at, new] > total[at, old] + 1e-6, new, old)


def moved(df: DataFrame, lexicon: Lexicon, table: np.ndarray) -> DataFrame:
    """The words of ``neighbours`` with their new ``class`` and their count ``n``."""
    classes = len(table)

    def choose(batches):
        for batch in batches:
            word, ending = (batch.column(i).to_numpy() for i in (0, 1))
            lists = batch.column(2)
            offsets = lists.offsets.to_numpy().astype(np.int64)
            code, n = (lists.values.field(i).to_numpy() for i in (0, 1))
            old = np.where(word < 0, lexicon.endings[ending], lexicon.label[np.maximum(word, 0)])
            for i, j in slices(offsets, 50_000):
                c, times = code[offsets[i] : offsets[j]], n[offsets[i] : offsets[j]]
                row = np.repeat(np.arange(j - i), np.diff(offsets[i : j + 1])) * 2 * classes
                both = c >= 2 * classes
                places = np.concatenate([(row + c)[~both], (row + c // classes - 2)[both], (row + classes + c % classes)[both]])
                found = np.bincount(places, np.concatenate([times[~both], times[both], times[both]]), (j - i) * 2 * classes)
                found = found.reshape(j - i, 2 * classes)
                new = best_classes(found, old[i:j], table)
                columns = [word[i:j], ending[i:j], new, found[:, :classes].sum(axis=1).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "ending", "class", "n"])

    return df.mapInArrow(choose, "word long, ending long, class long, n long")


def class_bigrams(df: DataFrame, text: str, lexicon: Lexicon, others: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one."""

    def count(hashes, endings):
        _, known, now = lexicon.of(hashes, endings)
        before = lexicon.before(now)
        pairs, n = np.unique(before[known] * classes + now[known], return_counts=True)
        ones = np.ones(np.count_nonzero(~known), np.int64)
        # pairs of known classes spread over keys that no other word has
        return [np.concatenate(x) for x in ((pairs, rare(hashes[~known])), (pairs // classes, before[~known]), (pairs % classes, -ones), (n, ones))]

    counted = _token_rows(df, text, count, "word long, before long, now long, n long")
    classed = counted.join(others.select("word", "class"), "word", "left")
    now = F.coalesce("class", "now").alias("now")
    rows = classed.groupBy("before", now).agg(F.sum("n").alias("n")).toArrow()  # at most one row for each pair of classes
    out = np.zeros((classes, classes))
    out[rows["before"].to_numpy(), rows["now"].to_numpy()] = rows["n"].to_numpy()
    return out


@dataclass
class ClassModel:
    lexicon: Lexicon
    others: DataFrame  # key, class and count of the words that are not sent
    step: np.ndarray  # log10 of P(class | class before) less log10 of the class's smoothed size
    total: int  # N
    distinct: int  # V


def fit(df: DataFrame, text: str = "text", classes: int = CLASSES, types: int = TYPES, sent_words: int = SENT_WORDS) -> ClassModel:
    """The model of all texts; a null text is empty. A smaller ``sent_words`` joins more words and sends fewer."""
    counts = word_counts(df, text)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end = F.col("word") == int(END)
    own = [r.word for r in counts.where(~end).orderBy(F.desc("n"), "word").limit(types).collect()]
    kinds = Types(np.sort(np.array(own, np.int64).view(np.uint64)))
    pairs = _bigrams(df, text, kinds)
    label = exchange(pairs, classes)

    sent = counts.where((F.col("n") * sent_words >= total) | end | F.col("word").isin(own)).toArrow()
    hashes, endings, n = (sent[c].to_numpy() for c in ("word", "ending", "n"))
    if not total:
        hashes, endings, n = np.array([END]).view(np.int64), np.array([ENDINGS]), np.array([0])
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    hashes, endings = hashes[order], endings[order]
    lexicon = Lexicon(hashes, n[order], label[kinds.of(hashes, endings)], label[len(own) :])

    member = np.eye(classes)[label]
    moves = ~np.isin(hashes, np.append(kinds.own, END))
    words = materialize(moved(neighbours(df, text, lexicon, moves, classes), lexicon, member.T @ pairs @ member))
    new = words.where("word >= 0").select("word", "class").toArrow()  # no more than were sent
    others = words.where("word < 0")
    common = others.groupBy("ending", "class").agg(F.sum("n").alias("n")).orderBy("n", F.desc("class")).collect()
    label, by_ending = lexicon.label.copy(), lexicon.endings.copy()
    label[new["word"].to_numpy()] = new["class"].to_numpy()
    for r in common:  # the most common one comes last
        by_ending[r["ending"]] = r["class"]
    lexicon = Lexicon(hashes, lexicon.counts, label, by_ending)

    table = class_bigrams(df, text, lexicon, others, classes)
    members = np.bincount(label, minlength=classes)
    for r in others.groupBy("class").agg(F.count(F.lit(1)).alias("v")).collect():
        members[r["class"]] += r["v"]
    sizes = table.sum(axis=0) + ADDED * (members + 1)
    step = np.log10((table + ADDED) / (table.sum(axis=1, keepdims=True) + ADDED * classes)) - np.log10(sizes)
    return ClassModel(lexicon, others.select("word", "class", "n"), step, total, distinct)


def scored(df: DataFrame, model: ClassModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Rows as ``row`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: of single words, and of the class model.
    """
    sent = df.sparkSession.sparkContext.broadcast((model.lexicon, model.step))
    classes = len(model.step)

    def work():
        lexicon, step = sent.value
        log_counts = np.log10(lexicon.counts + ADDED)

        def score(data, offsets):
            hashes, endings, first = tokens(data, offsets)
            place, known, now = lexicon.of(hashes, endings)
            before = lexicon.before(now)
            seen = known & (lexicon.counts[place] > 0)
            sums = [np.add.reduceat(np.where(known, x, 0), first[:-1]) for x in (seen, log_counts[place], step[before, now])]
            pair = (before * classes + now)[~known]
            words = pa.StructArray.from_arrays([pa.array(rare(hashes[~known])), pa.array(pair)], ["word", "pair"])
            places = np.concatenate([[0], np.cumsum(~known)])[first]
            return [np.diff(first), sums[0].astype(np.int64), *sums[1:], pa.ListArray.from_arrays(pa.array(places, pa.int32()), words)]

        return score

    word = T.StructType([T.StructField("word", T.LongType()), T.StructField("pair", T.LongType())])
    fields = {"n_tokens": T.LongType(), "sent": T.LongType(), "logs": T.DoubleType(), "steps": T.DoubleType(), "rare": T.ArrayType(word)}
    rows = materialize(annotated(df, text, fields, work, keep).withColumn("at", F.monotonically_increasing_id()))
    one = rows.select("at", F.inline("rare")).join(model.others, "word", "left")
    # the pair holds the class before and, for words never seen, the one of their ending
    pair = F.when(F.col("class").isNull(), F.col("pair")).otherwise(F.col("pair") - F.col("pair") % classes + F.col("class"))
    step = F.element_at(F.lit(model.step.ravel()), (pair + 1).cast("int"))
    log = F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))
    found = one.groupBy("at").agg(F.sum(log).alias("rare_logs"), F.sum(step).alias("rare_steps"), F.count("n").alias("rare_known"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    size = float(np.log10(model.total + ADDED * (model.distinct + 1)))
    return rows.join(found, "at", "left").select(
        "row",
        "n_tokens",
        (F.col("sent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * F.lit(size)).alias("base_score"),
        (logs + F.col("steps") + F.coalesce("rare_steps", F.lit(0.0))).alias("score"),
    )


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = docs.withColumn("held_out", remainder("doc_id", 10) == 0)
    model = fit(marked.where("not held_out"))
    return scored(marked, model, keep=["doc_id", "held_out"]).select(
        "row.doc_id",
        "row.held_out",
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
