"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled text in one pass. The model is a matrix of log
probabilities, languages by hash buckets, whose size doesn't depend on the corpus. It is broadcast,
and tasks multiply it by the sparse count matrix of each batch of texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import sizes_to_offsets, run_starts
from fleetledger.llm.tasks import (
    MAX_BROADCAST_BYTES,
    ComputedColumns,
    share,
    iter_slices,
    with_computed_columns,
)
from fleetledger.llm.words import TextBuffer

UNDETERMINED = "und"

# Bucket for n-grams with no letters. They carry no signal, so training reuses it to count texts.
_SEPARATOR_CODE = 0
# A bucket is rare for a language if its count is at most the mean count divided by this factor.
_RARITY_THRESHOLD = 8
_LANGUAGES_PER_TASK = 32
_CHARACTERS_AT_ONCE = 1 << 18


class NgramHasher:
    """Hashes character n-grams of length 1 to `longest` into `2**bits` buckets.

    Letters are lowercased, and characters other than letters and marks map to the same separator.
    """

    def __init__(self, longest: int = 4, bits: int = 18):
        self.longest = longest
        self.bits = bits
        self.buckets = 1 << bits
        normalized_codes = (
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
            for char in map(chr, range(0x10000))
        )
        self._folded = np.fromiter(normalized_codes, np.uint16)

    def hashed(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in bounded chunks, each position's text index and a bucket row per n-gram length."""
        padding = " " * (self.longest - 1)
        joined = "".join(padding + text for text in texts) + padding
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = sizes_to_offsets([len(padding) + len(text) for text in texts])
        for start in range(0, offsets[-1], _CHARACTERS_AT_ONCE):
            size = min(_CHARACTERS_AT_ONCE, offsets[-1] - start)
            chunk = code_points[start : start + size + len(padding)]
            codes = np.where(
                chunk < 0x10000, self._folded.take(chunk, mode="clip"), chunk
            )
            rolling_hash = np.zeros(size, np.uint32)
            buckets = np.empty((self.longest, size), np.uint32)
            for i, row in enumerate(buckets):
                rolling_hash *= 0x01000193
                rolling_hash += codes[i : i + size]
                np.multiply(
                    rolling_hash, np.uint32(pow(0x9E3779B1, i + 1, 2**32)), out=row
                )
            buckets >>= 32 - self.bits
            chars_per_text = np.diff(np.clip(offsets, start, start + size))
            yield np.repeat(
                np.arange(len(texts), dtype=np.uint32), chars_per_text
            ), buckets

    def sparse_counts(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of the text-by-bucket count matrix as (rows, columns, counts) in row order."""
        dtype = np.uint32 if len(texts) << self.bits < 2**32 else np.uint64
        for rows, buckets in self.hashed(texts):
            cells = np.sort(rows.astype(dtype) << self.bits | buckets, axis=None)
            starts = np.flatnonzero(run_starts(cells))
            unique_cells = cells[starts].astype(np.int64)
            yield unique_cells >> self.bits, unique_cells & self.buckets - 1, np.diff(
                starts, append=len(cells)
            )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. `log_probabilities[language, bucket]` is 0 for buckets unseen in training.

    `familiar` marks buckets that are common in at least one language. Merely occurring in training
    isn't enough, since noise in a large corpus gives every bucket a nonzero count.
    """

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    familiar: np.ndarray

    def predict(self, text: pa.Array) -> ComputedColumns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(text),
                "score": np.zeros(len(text)),
            }
        log_likelihoods = np.zeros((len(self.languages), len(text)))
        n_grams, n_known = np.zeros((2, len(text)))
        for rows, buckets, counts in self.hasher.sparse_counts(
            TextBuffer.of(text).decoded()
        ):
            row_starts = np.flatnonzero(run_starts(rows))
            row_indices = rows[row_starts]
            counts = counts.astype(np.float32)
            for total, weights in zip(log_likelihoods, self.log_probabilities):
                total[row_indices] += np.add.reduceat(
                    weights[buckets] * counts, row_starts, dtype=np.float64
                )
            n_grams[row_indices] += np.add.reduceat(
                counts * (buckets != _SEPARATOR_CODE), row_starts
            )
            n_known[row_indices] += np.add.reduceat(
                counts * self.familiar[buckets], row_starts
            )

        # N-grams of different lengths overlap, so scale the log-likelihoods to avoid overcounting.
        logits = log_likelihoods / self.hasher.longest + self.log_priors[:, None]
        posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        has_letters = np.asarray(
            pc.match_substring_regex(text, r"\p{L}").fill_null(False)
        )
        predicted = np.where(has_letters, logits.argmax(axis=0), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted),
            "score": has_letters * posterior * n_known / np.maximum(n_grams, 1),
        }


def train(
    labelled_docs: DataFrame, hasher: NgramHasher | None = None, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on rows with non-null `text` and `lang`. Duplicate rows each count."""
    hasher = hasher or NgramHasher()
    max_languages = MAX_BROADCAST_BYTES // (4 * hasher.buckets) - 1
    counts_by_lang = (
        labelled_docs.select("text", F.col("lang").cast("string"))
        .dropna()
        .mapInArrow(
            lambda batches: _count_ngrams(batches, hasher),
            "lang string, bucket bigint, n bigint",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("cells"))
        .limit(max_languages + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(counts_by_lang) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages don't fit a broadcast; hash to fewer bits"
        )

    counts = np.zeros((len(counts_by_lang), hasher.buckets), np.float32)
    for row, cells in zip(counts, counts_by_lang["cells"]):
        row[cells.values.field("bucket").to_numpy()] = cells.values.field(
            "n"
        ).to_numpy()
    n_texts = counts[:, _SEPARATOR_CODE].astype(np.float64)
    counts[:, _SEPARATOR_CODE] = 0
    seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + np.float32(
        smoothing * (seen.sum() + 1)
    )
    log_probabilities = np.log((counts + smoothing) / totals) * seen
    log_priors = np.log(n_texts / n_texts.sum())
    is_common = (counts > counts.mean(axis=1, keepdims=True) / _RARITY_THRESHOLD).any(
        axis=0
    )
    return LanguageModel(
        hasher,
        counts_by_lang["lang"].to_pylist(),
        log_priors,
        log_probabilities,
        is_common,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to each row, based only on its full `text`.

    `score` is the language's posterior times the fraction of the text's n-grams in the model's
    `familiar` buckets. An unknown script therefore scores low, as long as the hasher has several
    times as many buckets as the trained languages have common n-grams.

    Ties are broken alphabetically. Null text, text with no letters, and any text scored by a model
    trained on empty input get `und` with score 0. Duplicate rows are preserved, and existing
    `lang_pred` and `score` columns are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model, "the language model")
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, schema, lambda text: broadcast_model.value.predict(text), "text"
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language within one partition."""
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            language, counts = counts_by_lang.popitem()
            buckets = np.flatnonzero(counts)
            labels = pa.repeat(language, len(buckets))
            yield pa.record_batch(
                {"lang": labels, "bucket": buckets, "n": counts[buckets]}
            )

    for batch in batches:
        for text, lang in iter_slices(batch.columns):
            for language in pc.unique(lang).to_pylist():
                if language not in counts_by_lang:
                    if len(counts_by_lang) == _LANGUAGES_PER_TASK:
                        yield from flush()
                    counts_by_lang[language] = np.zeros(hasher.buckets, np.int64)
                lang_texts, counts = (
                    text.filter(pc.equal(lang, language)),
                    counts_by_lang[language],
                )
                n_texts = counts[_SEPARATOR_CODE] + len(lang_texts)
                for _, buckets in hasher.hashed(TextBuffer.of(lang_texts).decoded()):
                    counts += np.bincount(buckets.ravel(), minlength=hasher.buckets)
                counts[_SEPARATOR_CODE] = n_texts
    yield from flush()
