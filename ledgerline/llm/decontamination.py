"""Finding benchmark items in training documents, also when they were edited.

Strings of three words that an item and a document share are seeds. Around every seed the item is
aligned with the document by the Smith-Waterman algorithm, word by word, which tolerates changed,
added and missing words. Stretches that hold too few of the item's words to reach the least score
are passed over first, so common seeds cost little and none has to be left out.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import cut_lineage, slices

_WORDS = re.compile(r"\w+")
_SEED_WORDS = 3


def seeds_of(words: list[str], size: int = _SEED_WORDS) -> list[tuple[str, ...]]:
    """Every ``size`` words in a row; all words of a shorter text."""
    n = min(size, len(words))
    return list(zip(*(words[i:] for i in range(n)))) if n else []


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of the best local alignment, as a share of what a full copy gets.

    Equal words add 2; a changed, added or missing word takes 1.
    """
    places = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(new + places) - places
        best = max(best, int(row.max()))
    return best / (2 * len(item)) if len(item) else 0.0


def places_of_seeds(items: dict) -> dict[tuple, list[tuple]]:
    """The items and places that hold each seed."""
    places = defaultdict(list)
    for item, words in items.items():
        for place, seed in enumerate(seeds_of(words)):
            places[seed].append((item, place))
    return dict(places)


def matches(words: list[str], items: dict, seeds: dict[tuple, list[tuple]], short: tuple[int, ...], least_score: float) -> dict:
    """The best alignment score of each item that the text holds. Each stretch of a text is aligned once with an item.

    ``short`` has the lengths of those items that are too short for a full seed.
    """
    found, done, numbered = {}, {}, {}
    longest = min(_SEED_WORDS, len(words))
    # An item of one or two words is a shorter seed as a whole.
    for length in (*(n for n in short if n < longest), longest):
        own = seeds_of(words, length)
        if seeds.keys().isdisjoint(own):
            continue
        for at, seed in enumerate(own):
            for item, place in seeds.get(seed, ()):
                size = len(items[item])
                slack = size // 3 + 2
                start = at - place
                if abs(start - done.get(item, start - 2 * slack)) < slack // 2 or found.get(item) == 1.0:
                    continue
                done[item] = start
                if item not in numbered:
                    numbered[item] = {w: i for i, w in enumerate(items[item])}
                numbers = numbered[item]
                passage = [numbers.get(w, -1) for w in words[max(0, start - slack) : start + size + slack]]
                # No alignment scores more than the share of the item's words that can be matched at all.
                if len(passage) - passage.count(-1) < least_score * size:
                    continue
                score = align(np.array([numbers[w] for w in items[item]]), np.array(passage))
                if score >= least_score:
                    found[item] = max(score, found.get(item, 0.0))
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, block: int = 20_000, block_chars: int = 20_000_000, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Documents that hold a benchmark item, or an edited copy of one.

    Returns a row for each document and item whose alignment reaches ``least_score`` of that of a
    full copy: the id, the item's id and ``score``. Words are compared in lower case without
    punctuation. Items and texts that are NULL or have no word match nothing, repeated document
    rows give one row, empty tables give none, and other columns are ignored. Of texts that share an
    item id, each is searched and the best score counts.

    The benchmark is worked off in blocks of about ``block`` items or ``block_chars`` characters, each
    against all documents, so what is sent to the tasks is bounded whatever the size of the benchmark.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    wanted = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).dropna().distinct()
    kind, item_kind = chosen.schema["id"].dataType.simpleString(), wanted.schema["item"].dataType.simpleString()
    n_items, n_chars = wanted.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    context, blocks = docs.sparkSession.sparkContext, max(1, -(-n_items // block), -(-n_chars // block_chars))
    results = []
    for number in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).orderBy("item", "text").collect()
        items = {(r["item"], i): _WORDS.findall(r["text"].lower()) for i, r in enumerate(rows)}
        short = tuple({len(words) for words in items.values() if 0 < len(words) < _SEED_WORDS})
        shared = context.broadcast((items, places_of_seeds(items), short))

        def aligned(batches, shared=shared):
            items, seeds, short = shared.value
            for part in slices(batches, 1):
                hits = [(row, item, score) for row, text in enumerate(part.column(1).to_pylist()) for (item, _), score in matches(_WORDS.findall(text.lower()), items, seeds, short, least_score).items()]
                ids = part.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([h[1] for h in hits], item_type), pa.array([h[2] for h in hits], pa.float64())], ["id", "item", "score"])

        from pyspark.sql.pandas.types import to_arrow_type

        item_type = to_arrow_type(wanted.schema["item"].dataType)
        results.append(chosen.mapInArrow(aligned, f"id {kind}, item {item_kind}, score double"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return cut_lineage(whole.groupBy("id", "item").agg(F.max("score").alias("score"))).toDF(id_column, item_column, "score")
