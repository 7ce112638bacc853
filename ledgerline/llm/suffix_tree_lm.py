"""Scoring texts with a probabilistic suffix tree.

The model reads a text as bytes: its words in lower case, a space after each, and an end mark.
It predicts each byte from the longest stored context before it, its longest suffix state. A context is stored only if the
bytes that follow it differ enough from those that follow its shorter form.

Beside it stands a plain word model, as a base to compare with: how often each word occurs.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import as_bytes, cut_lineage, slices

_END = b"\n"
_SEED = 42
#: The word hash that stands for the end of a text.
_END_WORD = xxhash.xxh64_intdigest(_END, _SEED) - (1 << 63)


def _signed(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, _SEED) - (1 << 63)


def _symbols(texts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and the places in it that count.

    In front of each text stand ``depth`` end marks, so that every place has a full context.
    """
    parts = [b" ".join([*words, b""]) + _END for words in texts]
    pad = _END * depth
    sizes = np.array([len(p) for p in parts])
    places = np.arange(sizes.sum()) + np.repeat(depth * np.arange(1, len(parts) + 1), sizes)
    return np.frombuffer(b"".join(x for p in parts for x in (pad, p)), np.uint8), places


def gather_counts(docs: DataFrame, depth: int, most_words: int = 200_000) -> DataFrame:
    """Count words and strings of ``depth`` + 1 bytes over the one text column of ``docs``.

    Returns ``word`` (true for words), ``key`` (a word's hash, or the bytes as a number) and
    ``n``. Tasks add up what they see before it is shuffled, up to ``most_words`` words at once.
    """
    def counted(batches):
        words: Counter = Counter()

        def rows(is_word, keys, n):
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["word", "key", "n"])

        for part in slices(batches, 0, most=4 << 20):
            texts = [t.lower().split() for t in as_bytes(part.column(0))]
            for text in texts:
                words.update(text)
            words[_END] += len(texts)
            data, places = _symbols(texts, depth)
            gram = np.zeros(len(places), np.int64)
            for back in range(depth, -1, -1):
                gram = gram << 8 | data[places - back]
            yield rows(False, *np.unique(gram, return_counts=True))
            if len(words) > most_words:
                yield rows(True, [_signed(w) for w in words], list(words.values()))
                words.clear()
        yield rows(True, [_signed(w) for w in words], list(words.values()))

    found = docs.mapInArrow(counted, "word boolean, key bigint, n bigint")
    return found.groupBy("word", "key").agg(F.sum("n").alias("n"))


def select_contexts(grams: DataFrame, depth: int, least_gain: float) -> DataFrame:
    """The bytes that follow each stored context: ``depth``, ``context``, ``next``, ``n``.

    ``grams`` has ``key`` and ``n``. A context is stored if the divergence of what follows it from
    what follows the context without its first byte, weighted by how often it occurs, is at least
    ``least_gain`` nats per byte of the corpus. As these gains add up to a few nats at most for
    each depth, that also bounds the number of contexts, whatever the size of the corpus.
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")
    masks = F.element_at(F.array(*(F.lit((1 << 8 * d) - 1) for d in range(depth + 1))), F.col("depth") + 1)
    levels = grams.select(places, "key", "n").select("depth", F.shiftright("key", 8).bitwiseAND(masks).alias("context"), F.col("key").bitwiseAND(255).alias("next"), "n")
    levels = levels.groupBy("depth", "context", "next").agg(F.sum("n").alias("n"))
    levels = cut_lineage(levels.withColumn("total", F.sum("n").over(Window.partitionBy("depth", "context"))))
    whole = levels.where("depth = 0").agg(F.sum("n")).first()[0] or 0
    # What follows a context also follows its shorter form, so a gain is below total * ln(whole / total).
    likely = levels.where((F.col("depth") > 0) & (F.col("total") * F.log(whole / F.col("total")) >= least_gain * whole))
    shorter = F.element_at(F.array(*(F.lit((1 << 8 * max(0, d - 1)) - 1) for d in range(depth + 1))), F.col("depth") + 1)
    above = levels.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("short"), "next", F.col("n").alias("n_short"), F.col("total").alias("total_short"))
    compared = likely.withColumn("short", F.col("context").bitwiseAND(shorter)).join(above, ["depth", "short", "next"])
    gain = F.sum(F.col("n") * F.log(F.col("n") * F.col("total_short") / (F.col("total") * F.col("n_short"))))
    stored = compared.groupBy("depth", "context").agg(gain.alias("gain")).where(F.col("gain") >= least_gain * whole)
    # The way to a context leads over all its shorter forms.
    ways = stored.select(F.explode(F.sequence(F.lit(0), "depth")).alias("depth"), "context")
    ways = ways.select("depth", F.col("context").bitwiseAND(masks).alias("context")).distinct()
    root = levels.where("depth = 0").select("depth", "context").distinct()
    return levels.join(ways.union(root).distinct(), ["depth", "context"]).select("depth", "context", "next", "n")


@dataclass(frozen=True)
class SuffixTree:
    """``symbol`` numbers the bytes seen in training from 1 and all others 0. ``child`` leads from a
    context to the one that is longer by a byte in front (0: none), ``chance`` has the log10
    probability of each next byte."""

    depth: int
    symbol: np.ndarray
    child: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, rows, depth: int, smoothing: float = 2.0) -> SuffixTree:
        """From the rows of :func:`select_contexts` as a pandas frame.

        A context's counts are smoothed with the distribution of its shorter form, weighted as
        ``smoothing`` observations; those of the empty context with an even one over all bytes.
        """
        seen = np.unique(rows["next"].to_numpy(np.int64))
        symbol = np.zeros(256, np.int64)
        symbol[seen] = np.arange(1, len(seen) + 1)
        rows = rows.sort_values(["depth", "context"], kind="stable")
        nodes = {(0, 0): 0}
        for d, c in rows[["depth", "context"]].drop_duplicates().itertuples(index=False):
            nodes.setdefault((int(d), int(c)), len(nodes))
        size = len(seen) + 1
        child, chance = np.zeros((len(nodes), size), np.int32), np.zeros((len(nodes), size))
        node = np.array([nodes[d, c] for d, c in zip(rows["depth"].tolist(), rows["context"].tolist())], np.int64)
        chance[node, symbol[rows["next"].to_numpy(np.int64)]] = rows["n"]
        even = np.full(size, 1 / 256)
        even[0] = (256 - len(seen)) / 256
        for (d, c), i in nodes.items():
            shorter = even
            if d:
                parent = nodes[d - 1, c & (1 << 8 * (d - 1)) - 1]
                child[parent, symbol[c >> 8 * (d - 1)]] = i
                shorter = chance[parent]
            chance[i] = (chance[i] + smoothing * shorter) / (chance[i].sum() + smoothing)
        chance[:, 0] /= max(1, 256 - len(seen))
        return cls(depth, symbol, child, np.log10(np.maximum(chance, 1e-300)).astype(np.float32))

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """The log10 probability of each word and end, for texts given as their words in lower case."""
        data, places = _symbols(texts, self.depth)
        data = self.symbol[data]
        state = np.zeros(len(places), np.int64)
        active, at = np.arange(len(places)), places
        for back in range(1, self.depth + 1):
            longer = self.child[state[active], data[at - back]]
            going = longer > 0
            active, at = active[going], at[going]
            state[active] = longer[going]
        words = np.array([len(w) for text in texts for w in (*text, b"")])
        return np.add.reduceat(self.chance[state, data[places]].astype(np.float64), np.cumsum(words + 1) - words - 1)


def score_documents(docs: DataFrame, learn_from: Column, depth: int = 5, least_gain: float = 3e-5, common_words: int = 200_000, word_share: float = 0.75, remembered: int = 400_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the texts where ``learn_from`` holds and score every whole text.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (the log10 probability of the words one by
    one, each count raised by 0.1) and ``score`` (that of the model). A NULL text is an empty one,
    whose only token is the end. If there is nothing to learn from, every byte is as likely as any
    other. Other columns are ignored, and repeated rows get the same scores.

    Counts of the ``common_words`` most frequent words are sent to all tasks. The other words meet
    their counts in a join, so scores do not depend on ``common_words``. The model gives a word
    ``word_share`` of its chance by frequency, if it was seen in training, and the rest of its chance
    by the suffix tree. A task remembers up to about ``remembered`` words.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    counts = cut_lineage(gather_counts(docs.where(learn_from).select(text.alias("text")), depth))
    words, grams = counts.where("word").select("key", "n"), counts.where("NOT word").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = total + 0.1 * (distinct + 1)
    tree = SuffixTree.build(select_contexts(grams, depth, least_gain).toPandas(), depth)
    top = words.orderBy(F.desc("n"), "key").limit(common_words).union(words.where(F.col("key") == _END_WORD)).toPandas()
    common_chances = dict(zip(top["key"].tolist(), np.log10((top["n"].astype(float) + 0.1) / whole).tolist()))
    shared = docs.sparkSession.sparkContext.broadcast((tree, common_chances))
    end_chance, learned = common_chances.get(_END_WORD, math.log10(0.1 / whole)), total > 0

    def scored(batches):
        (tree, common), chances = shared.value, {}
        for part in slices(batches, 1, most=2 << 20):
            texts = [t.lower().split() for t in as_bytes(part.column(1))]
            if len(chances) > remembered:
                chances.clear()
            for word in {w for text in texts for w in text}.difference(chances):
                chances[word] = common.get(_signed(word), -np.inf)
            sizes = np.array([len(t) + 1 for t in texts])
            begins = np.cumsum(sizes) - sizes
            alone = np.array([c for text in texts for c in (*map(chances.__getitem__, text), end_chance)])
            is_common = np.isfinite(alone)
            mixed = np.logaddexp(math.log(word_share) + alone * math.log(10), math.log(1 - word_share) + tree.score(texts) * math.log(10)) / math.log(10)
            base, known, score = (np.add.reduceat(x, begins) for x in (np.where(is_common, alone, 0), is_common.astype(np.int64), mixed))
            known = known if learned else known - 1
            keys = [_signed(w) for text in texts for w in text if chances[w] == -np.inf]
            ends = np.cumsum([0, *np.add.reduceat((~is_common).astype(np.int64), begins)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(mixed[~is_common])], ["key", "by_tree"]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(known), pa.array(base), pa.array(score), lists], ["id", "n_tokens", "known", "base", "score", "rare"])

    chosen = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    found = cut_lineage(chosen.mapInArrow(scored, f"id {kind}, n_tokens bigint, known bigint, base double, score double, rare array<struct<key:bigint,by_tree:double>>"))
    # The checkpoint fixes which rows a partition holds, so these numbers stay the same.
    found = found.withColumn("row", F.monotonically_increasing_id())
    rare = found.select("row", F.inline("rare")).join(words, "key", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    chance = F.log10((F.col("n") + 0.1) / whole)
    # log10(1 + 10 ** gap) is what the share by frequency adds to the word's score by the tree alone.
    gap = chance + math.log10(word_share) - F.col("by_tree")
    added = F.greatest(gap, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(gap)))
    rare = rare.groupBy("row").agg(F.sum(chance).alias("more"), F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.when(F.col("n") > 0, added)).alias("more_score"))
    return found.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
