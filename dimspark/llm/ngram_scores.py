"""Language-model scores of documents by stupid backoff over word pairs.

A word scores the count of its pair over that of the word before it, if the pair occurs
elsewhere too, and otherwise a fixed fraction of its own share of all words.  A
document's score is the mean logarithm over its words.

All counts are exact and cover the whole corpus.  Words that make up over one in 2**20 of
it are common.  There are at most 2**20 of those, so their counts can be sent to every
task.  Every other word has a home, the bucket that counts it.  Pairs are exploded
document by document and dealt to the homes of their rare words, or by hash if both words
are common.  So a bucket has all occurrences of its pairs, and all of its rare words, and
counting and joining the counts back to the documents take one shuffle.  A pair needs the
count of only one of its words, and of two homes that word's home scores it.
Pairs travel packed in arrays, which is several times smaller than in rows.  Pairs that
would fill a counting task by themselves are counted first and scored where the text is.
Sums return to the batch of documents they came from, packed as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.llm.tokens import WHITE_SPACE, encode, mix, word_hashes
from dimspark.session import ensure_checkpoint_dir

BACKOFF = 0.4
LEAST_COUNT = 2  # rarer pairs say nothing about other texts
COMMON = 1 << 20
BUCKET = 3_000_000  # words whose pairs one task counts
BATCH = 2_000_000  # words packed at a time

PACKED = "bucket long, batch long, rows array<long>, owners binary, pairs binary, lasts binary"
SUMS = "batch long, rows array<long>, scores array<double>, n array<long>"


def words_of(text: str | None) -> np.ndarray:
    """32-bit hashes of the white-space separated words, with A-Z in lower case."""
    return (word_hashes(encode(text).lower(), WHITE_SPACE) >> np.uint64(32)).astype(np.uint32)


def counted(docs: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(key, n): how often `keys_of` gives each key for the words of a text, added up within each batch before the shuffle."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.concatenate([np.zeros(0, np.uint64), *(keys_of(words_of(text)).astype(np.uint64) for text in batch["text"])])
            keys, n = np.unique(keys, return_counts=True)
            yield pd.DataFrame({"key": keys.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Each word but the last in the upper half of an integer, with the next word in the lower."""
    return words[:-1].astype(np.uint64) << np.uint64(32) | words[1:]


def halves(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)


class Counts:
    """Counts of some keys; 0 for any other."""

    def __init__(self, found: pd.DataFrame):
        found = found.assign(key=found["key"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
        self.keys, self.counts = found["key"].to_numpy(np.uint64), found["n"].to_numpy(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys.astype(np.uint64)), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


class CommonWords(Counts):
    """Counts of common words, and of all words together."""

    def __init__(self, found: pd.DataFrame, total: int):
        super().__init__(found)
        self.total = max(1, total)

    def score(self, counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Log scores of pairs, given how often each occurs, and the word of it that `deciding` names."""
        return np.log(np.where(counts >= LEAST_COUNT, counts / word_counts, BACKOFF * word_counts / self.total))


def deciding(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The word whose count a pair's score needs: the first, or the second where the pair is too rare."""
    first, second = halves(pairs)
    return np.where(counts >= LEAST_COUNT, first, second)


def common_words(docs: DataFrame) -> CommonWords:
    counts = counted(docs, lambda words: words).checkpoint()
    total = int(counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    return CommonWords(counts.where(F.col("n") * COMMON > total).toPandas(), total)


def frequent_pairs(docs: DataFrame, shared: Broadcast[CommonWords]) -> Counts:
    """Counts of the pairs that occur more often than one task should count; at most 2**20, as both words are common."""
    least = max(BUCKET, shared.value.total // COMMON)

    def candidates(words: np.ndarray) -> np.ndarray:
        frequent = shared.value.of(words) > least  # a frequent pair has frequent words
        return pairs_of(words)[frequent[:-1] & frequent[1:]]

    return Counts(counted(docs, candidates).where(F.col("n") > least).toPandas())


def dealt(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each word or pair."""
    return (mix(keys) % np.uint64(buckets)).astype(np.int64)


def packed_pairs(docs: DataFrame, common: Broadcast[CommonWords], frequent: Broadcast[Counts], buckets: int) -> DataFrame:
    """Word pairs of each batch of documents, but for frequent ones, packed by the buckets that count them.

    `lasts` has the rare words that end a document, which begin no pair but count as well.
    """

    def in_order(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places ordered by bucket, and where each bucket begins and ends there."""
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def packed(number: int, rows: list[int], texts: list[np.ndarray]) -> pd.DataFrame:
        batch = TaskContext.get().partitionId() << 32 | number
        pairs = np.concatenate([pairs_of(t) for t in texts])
        owners = np.repeat(np.arange(len(texts), dtype=np.uint16), [len(t) - 1 for t in texts])
        others = frequent.value.of(pairs) == 0
        pairs, owners = pairs[others], owners[others]
        first, second = halves(pairs)
        rare, rare_second = common.value.of(first) == 0, common.value.of(second) == 0
        bucket = dealt(np.where(rare, first, np.where(rare_second, second, pairs)), buckets)
        second_home = dealt(second, buckets)
        twice = np.flatnonzero(rare & rare_second & (second_home != bucket))
        pairs, owners, bucket = np.append(pairs, pairs[twice]), np.append(owners, owners[twice]), np.append(bucket, second_home[twice])
        lasts = np.array([t[-1] for t in texts], np.uint32)
        lasts = lasts[common.value.of(lasts) == 0]
        (order, ends), (last_order, last_ends) = in_order(bucket), in_order(dealt(lasts, buckets))
        out = []
        for b in np.flatnonzero(np.diff(ends) + np.diff(last_ends)):
            part, last_part = order[ends[b] : ends[b + 1]], last_order[last_ends[b] : last_ends[b + 1]]
            present, owner = np.unique(owners[part], return_inverse=True)
            out.append((
                b, batch, [rows[i] for i in present], owner.astype(np.uint16).tobytes(), pairs[part].tobytes(), lasts[last_part].tobytes(),
            ))
        return pd.DataFrame(out, columns=["bucket", "batch", "rows", "owners", "pairs", "lasts"])

    def batched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, texts, size = 0, [], [], 0
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                words = words_of(text)
                if len(words):
                    rows.append(row)
                    texts.append(words)
                    size += len(words)
                if size >= BATCH or len(rows) == 1 << 16:
                    yield packed(number, rows, texts)
                    number, rows, texts, size = number + 1, [], [], 0
        if rows:
            yield packed(number, rows, texts)

    return docs.select("row", "text").mapInPandas(batched, PACKED)


def scored_bucket(packs: pd.DataFrame, common: CommonWords, buckets: int) -> pd.DataFrame:
    """`SUMS` of each pack: for its documents, the summed log scores of the pairs scored in this bucket, and their number."""
    pairs = np.frombuffer(b"".join(packs["pairs"]), np.uint64)
    lasts = np.frombuffer(b"".join(packs["lasts"]), np.uint32)
    ends = np.cumsum(packs["rows"].map(len).to_numpy())
    owners = np.concatenate([np.frombuffer(o, np.uint16).astype(np.int64) + end - len(r) for o, r, end in zip(packs["owners"], packs["rows"], ends)])
    distinct, at, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    # Each occurrence of a word begins a pair or ends a document.
    words, of_word = np.unique(np.append(halves(distinct)[0], lasts), return_inverse=True)
    occurrences = np.bincount(of_word, np.append(counts, np.ones(len(lasts))))
    at_home = Counts(pd.DataFrame({"key": words.astype(np.int64), "n": occurrences}))
    word = deciding(distinct, counts)
    word_counts = common.of(word)
    here = (word_counts > 0) | (dealt(word, buckets) == packs["bucket"].iat[0])
    word_counts = np.where(word_counts > 0, word_counts, at_home.of(word))
    scores = np.where(here, common.score(counts, np.maximum(word_counts, 1)), 0)
    return pd.DataFrame({
        "batch": packs["batch"],
        "rows": packs["rows"],
        "scores": np.split(np.bincount(owners, scores[at], ends[-1]), ends[:-1]),
        "n": np.split(np.bincount(owners, here[at], ends[-1]).astype(np.int64), ends[:-1]),
    })


def added_up(sums: pd.DataFrame) -> pd.DataFrame:
    """(row, score, n) of the documents of one batch, over all buckets."""
    parts = pd.DataFrame({name: np.concatenate(sums[column].tolist()) for name, column in (("row", "rows"), ("score", "scores"), ("n", "n"))})
    return parts.groupby("row", as_index=False).sum()


def with_scores(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_words, score) for each row of `docs` (doc_id, text).

    `score` is the mean log score of the words after the first, null for texts of fewer than
    two words.  Repeated rows count each time and get equal scores.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    send = docs.sparkSession.sparkContext.broadcast
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    common = send(common_words(docs))
    frequent = send(frequent_pairs(docs, common))

    @F.pandas_udf("n_words long, score double, n long")
    def in_place(texts: pd.Series) -> pd.DataFrame:
        """Number of words, and the summed scores and number of frequent pairs."""
        out = []
        for words in map(words_of, texts):
            pairs = pairs_of(words)
            counts = frequent.value.of(pairs)
            pairs, counts = pairs[counts > 0], counts[counts > 0]
            scores = common.value.score(counts, common.value.of(deciding(pairs, counts)))
            out.append((len(words), scores.sum(), len(pairs)))
        return pd.DataFrame(out, columns=["n_words", "score", "n"])

    buckets = max(1, -(-common.value.total // BUCKET))
    packs = packed_pairs(docs, common, frequent, buckets)
    sums = packs.groupBy("bucket").applyInPandas(lambda pack: scored_bucket(pack, common.value, buckets), SUMS)
    by_batch = sums.groupBy("batch").applyInPandas(added_up, "row long, score double, n long")
    # A repeated row adds equal sums each time, so the mean stays.
    others = by_batch.groupBy("row").agg((F.sum("score") / F.sum("n")).alias("mean"))
    found = docs.select("doc_id", "row", in_place("text").alias("p")).select("doc_id", "row", "p.*").join(others, "row", "left")
    pairs = F.col("n_words") - 1
    total = F.col("score") + F.coalesce(F.col("mean") * (pairs - F.col("n")), F.lit(0))
    return found.select("row", "doc_id", "n_words", F.when(pairs > 0, total / pairs).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, n_words and score."""
    return with_scores(spark.read.parquet(f"{folder}/documents.parquet")).drop("row")
