"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, one bit per language in each slot, so a single lookup returns a bitmask of all the
languages that contain an n-gram. A text is assigned the language with the highest n-gram hit rate,
corrected for each filter's false positive rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from millrace.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    slice_by_text_bytes,
)
from millrace.llm.columns import wrap_rows, unwrap_rows, to_utf8_bytes
from millrace.schemas import from_rows
from millrace.sources.storage import temporary_work
from millrace.sources.tables import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_CHUNK_BYTES = 2**18
_MAX_SYMBOLS = 2**21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, most frequent first, and their Bloom filters, packed eight per ``masks`` row."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's corrected hit rate per language, and whether it has any n-grams."""
        slot_bits = self.masks.shape[1].bit_length() - 1
        totals = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.masks), 8))
        for hashes, counts in _hash_ngrams(texts):
            first_slots, second_slots = (
                hashes >> shift & 2**slot_bits - 1
                for shift in _get_slot_shifts(slot_bits)
            )
            bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            for row, masks in enumerate(self.masks):
                bins = bin_offsets + (
                    masks.take(first_slots) & masks.take(second_slots)
                )
                mask_counts = np.bincount(bins, minlength=len(texts) * 256).reshape(
                    -1, 256
                )
                hits[:, row] += mask_counts @ _BYTE_TO_BITS
            totals += counts
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / totals.clip(1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return ((hit_rates - fp_rates) / (1 - fp_rates).clip(1e-9)).clip(
            0, 1
        ), totals > 0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the highest-scoring language and its score for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for chunk in slice_by_text_bytes(texts, _CHUNK_BYTES) if self.languages else ():
            hit_rates, has_letters = self.shares(texts[chunk])
            top_languages = np.array(self.languages, object)[hit_rates.argmax(axis=1)]
            predictions[chunk] = np.where(has_letters, top_languages, UNDETERMINED)
            scores[chunk] = hit_rates.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )


def fit(
    examples: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    texts_per_language: int = 5_000,
    min_relative_frequency: float = 0.2,
    slot_bits: int = 22,
) -> LanguageModel:
    """Train the Bloom filters on labelled texts.

    About ``texts_per_language`` distinct, untruncated texts are sampled by hash for each language.
    An n-gram is added to a language only if it is at least ``min_relative_frequency`` times as
    frequent there as in any other, which filters out quotations, boilerplate and mislabelled text.
    The model uses ``2 ** slot_bits`` bytes per eight languages, regardless of corpus size.

    Rows with a null text or label are ignored, and duplicates count once. Empty input produces a
    model with no languages. Raises ValueError if there are more than `MAX_LANGUAGES` labels.
    """
    spark = examples.sparkSession
    labelled = examples.select(
        col(text).cast("binary").alias("text"), col(label).cast("string").alias("label")
    ).dropna()
    label_counts = labelled.groupBy("label").agg(
        approx_count_distinct("text").alias("texts")
    )
    label_counts = label_counts.orderBy(desc("texts"), "label").take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")

    sample_rates = [
        (name, i, texts_per_language / n) for i, (name, n) in enumerate(label_counts)
    ]
    sample_rates = from_rows(
        spark, sample_rates, "label string, language int, rate double"
    )
    is_sampled = pmod(xxhash64("text"), lit(2**40)) / 2**40 < col("rate")
    sample = (
        labelled.join(broadcast(sample_rates), "label")
        .filter(is_sampled)
        .select("language", "text")
    )
    with temporary_work(spark):
        ngrams = _select_characteristic_ngrams(
            sample.distinct(), min_relative_frequency
        )
        masks = _build_bloom_filters(ngrams, len(label_counts), slot_bits)
    fill_ratios = [
        np.mean(masks[i // 8] >> i % 8 & 1) for i in range(len(label_counts))
    ]
    return LanguageModel(
        tuple(name for name, _ in label_counts), masks, np.square(fill_ratios)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the predicted language, and ``score``, its corrected n-gram hit rate.

    Each row is scored independently on its full text, of any length, without a shuffle. The result
    is ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties
    go to the language with more training examples. Existing ``lang_pred`` and ``score`` columns are
    overwritten; all others are preserved.
    """
    scored = wrap_rows(docs, best=_predict_language(docs, model, text))
    return unwrap_rows(scored, lang_pred=col("best.lang"), score=col("best.score"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Keep rows that `identify_languages` scores above ``min_score``, unchanged; drop ``und``."""
    return docs.filter(
        _predict_language(docs, model, text)["score"] > max(min_score, 0)
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(**broadcast_model.value).predict(texts)

    return predict(to_utf8_bytes(text))


def _get_slot_shifts(slot_bits: int) -> tuple[int, int]:
    """Return the shifts that extract an n-gram's two slot indices from the top bits of its hash."""
    return 64 - slot_bits, 64 - 2 * slot_bits


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and per-text n-gram counts, in chunks of bounded size.

    Letters are lowercased. Each run of non-letters between or around words becomes one boundary
    marker.
    """
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    characters = np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters).take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    symbols = (code_points * is_letter)[keep_mask]
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    for chunk_start in range(0, len(symbols), _MAX_SYMBOLS):
        chunk = symbols[
            chunk_start : chunk_start + _MAX_SYMBOLS + max(_NGRAM_ORDERS) - 1
        ].astype(np.uint64)
        hashes = np.ones(len(chunk), np.uint64)
        starts = (offsets[:-1] - chunk_start).clip(0)
        for order in range(1, max(_NGRAM_ORDERS) + 1):
            next_symbols = chunk[order - 1 :]
            hashes = (hashes[: len(next_symbols)] + next_symbols) * _HASH_MULTIPLIER
            if order in _NGRAM_ORDERS:
                counts = (
                    (offsets[1:] - chunk_start - order + 1).clip(max=_MAX_SYMBOLS)
                    - starts
                ).clip(0)
                yield hashes.take(concat_ranges(starts, counts)).view(np.int64), counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _MAX_SYMBOLS):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for hashes, _ in _hash_ngrams(texts):
                ngrams, counts = np.unique(hashes, return_counts=True)
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["language", "ngram", "n"])


def _select_characteristic_ngrams(
    sample: DataFrame, min_relative_frequency: float
) -> DataFrame:
    counts = sample.mapInArrow(_count_ngrams, "language int, ngram bigint, n bigint")
    counts = materialize(
        counts.groupBy("language", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    return (
        counts.join(broadcast(totals), "language")
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
        .filter(frequency >= min_relative_frequency * col("highest"))
    )


def _build_bloom_filters(
    ngrams: DataFrame, num_languages: int, slot_bits: int
) -> np.ndarray:
    """Set the filter bits in Spark, eight slots per 64-bit word, and collect them to the driver."""
    slots = [
        pmod(shiftright("ngram", shift), 2**slot_bits)
        for shift in _get_slot_shifts(slot_bits)
    ]
    words = (
        ngrams.select("language", explode(array(*slots)).alias("slot"))
        .groupBy(
            expr(f"(shiftleft(language div 8, {slot_bits}) + slot) div 8").alias("word")
        )
        .agg(
            expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + language % 8)))").alias(
                "bits"
            )
        )
        .toArrow()
    )
    masks = np.zeros((math.ceil(num_languages / 8), 2**slot_bits), np.uint8)
    masks.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return masks
