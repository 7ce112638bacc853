"""Language identification by error-correcting output codes.

Each language gets a codeword of plus and minus ones. One binary classifier per bit looks at
hashed character n-grams and says which side a text is on; the language whose codeword loses
least against all answers wins, so a few wrong answers do no harm. Answers count by how well
their classifier tells the language in question.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import as_bytes, slices

UNKNOWN = "und"
_BUCKETS = 1 << 15
#: Byte classes: ASCII letters in lower case, every byte above ASCII, and one class for the rest.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


def codewords(n: int, bits: int = 31) -> np.ndarray:
    """Codewords of ``n`` languages as rows of +1 and -1.

    Up to six languages get every way to split them in two. More get ``bits`` splits (or twice
    as many as needed to number the languages), each the farthest from the earlier ones among
    random candidates with a fixed seed.
    """
    if n <= 6:
        splits = [[1 if x >> i & 1 else -1 for i in range(n)] for x in range(1, max(2, 1 << (n - 1)))]
        return np.array(splits, np.int64).T
    random, chosen = np.random.default_rng(7), []
    while len(chosen) < max(bits, 2 * n.bit_length()):
        tries = random.permuted(np.tile(np.where(np.arange(n) % 2, 1, -1), (64, 1)), axis=1)
        near = np.abs(tries @ np.array(chosen).T).max(1) if chosen else np.zeros(64)
        chosen.append(tries[near.argmin()])
    return np.array(chosen).T


def grams(text: bytes, step: int = 1 << 20):
    """Bucket numbers of the two- and three-byte strings of a text that touch a letter, ``step`` bytes at a time."""
    for at in range(0, max(1, len(text)), step):
        c = _FOLD[np.frombuffer(b" " + text[at : at + step] + b" ", np.uint8)]
        two = c[:-1] << 8 | c[1:]
        three = two[:-1] << 8 | c[2:]
        two, three = two[two != 0x2020], three[(three & 0xFFFF) != 0x2020]
        for values in (two, three):
            yield (values * np.uint32(2654435761)) >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: log odds by bucket and bit; ``trust``: by language and bit; ``codes``: by language."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: bytes, evidence: int = 60) -> tuple[str, float, float]:
        """The language, its probability, and the runner-up's.

        Long texts count as ``evidence`` n-grams at most, as neighbouring n-grams repeat each
        other and a sum over all of them would always look certain.
        """
        if not self.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNKNOWN, 0.0, 0.0
        total, n = np.zeros(self.codes.shape[1]), 0
        for found in grams(text):
            total += self.weights[found].sum(0, dtype=np.float64)
            n += len(found)
        answers = total / (n + evidence) * evidence
        loss = (self.trust * np.logaddexp(0, -self.codes * answers)).sum(1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        order = np.argsort(-chance, kind="stable")
        return self.languages[order[0]], float(chance[order[0]]), float(chance[order[1]]) if len(order) > 1 else 0.0


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang", sample: int = 4000) -> LanguageModel:
    """Fit the binary classifiers on about ``sample`` texts of each language.

    Rows without text or language are left out. A language with fewer texts gives all of them.
    The sample is chosen by a hash of the text, so it does not depend on how rows are stored.
    """
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((_BUCKETS, 1)), np.zeros((0, 1)))
    share = F.coalesce(*(F.when(F.col("lang") == x, F.lit(min(1.0, sample / n))) for x, n in sizes.items()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def counted(batches):
        sums = np.zeros((len(languages), _BUCKETS), np.int64)
        for part in slices(batches, 0):
            for text, language in zip(as_bytes(part.column(0)), part.column(1).to_pylist()):
                for found in grams(text):
                    sums[languages.index(language)] += np.bincount(found, minlength=_BUCKETS)
        language, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(sums[language, bucket])], ["language", "bucket", "n"])

    found = rows.mapInArrow(counted, "language bigint, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), _BUCKETS))
    counts[found["language"], found["bucket"]] = found["n"]
    share_of = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.stack([share_of[codes[:, b] == side].mean(0) if (codes[:, b] == side).any() else np.full(_BUCKETS, 1 / _BUCKETS) for side in (1, -1)]) for b in range(codes.shape[1])]
    weights = np.stack([np.log(plus / minus) for plus, minus in sides], 1)
    margin = np.maximum(codes * (share_of @ weights), 1e-3)
    return LanguageModel(languages, codes, weights.astype(np.float32), margin / margin.sum(1, keepdims=True) * codes.shape[1])


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", least_lead: float = 0.2) -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``: the winner leads the
    runner-up by less than ``least_lead``. A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if the model has learned no language. Repeated rows are judged
    one by one; other columns are never read.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches):
        for part in slices(batches, 1):
            found = [shared.value.predict(t) for t in as_bytes(part.column(1))]
            language, score, second = zip(*found)
            unsure = [s - r < least_lead for _, s, r in found]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(language), pa.array(score), pa.array(unsure)], ["id", "lang_pred", "score", "ambiguous"])

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(predicted, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_column)

