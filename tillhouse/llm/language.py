"""Language identification by cosine similarity between text hypervectors and language prototypes.

A prototype is the bundle (`hypervectors`) of all trigrams in the texts labelled with a language.
Both training and prediction read each text in full, and neither shuffles the texts.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_bytes
from tillhouse.llm.hypervectors import CHARACTERS_AT_ONCE, bundle, count_trigrams
from tillhouse.workers import Batches, map_batches, ship_library

UNDETERMINED = "und"

_TEXT_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted `languages` in sorted order, and their `prototypes` as unit-length row vectors."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int

    def closest(self, texts: list[str]) -> Iterator[dict]:
        """Yield the predicted language (`lang_pred`) and its `score` for each text."""
        vectors = bundle(*count_trigrams(texts), self.prototypes.shape[1], self.seed)
        norms = np.linalg.norm(vectors, axis=1)
        for norm, dot_products in zip(norms, vectors @ self.prototypes.T):
            if norm and self.languages:
                score = min(max(dot_products.max() / norm, 0.0), 1.0)
                yield {
                    "lang_pred": self.languages[dot_products.argmax()],
                    "score": score,
                }
            else:
                yield {"lang_pred": UNDETERMINED, "score": 0.0}


def fit_profiles(
    docs: DataFrame, dimensions: int = 2048, seed: int = 0, max_languages: int = 2000
) -> LanguageProfiles:
    """Fit profiles from `text` and `lang`, ignoring rows with a null `lang` or no letters.

    Raises `ValueError` for more than `max_languages` labels, since every task holds all prototypes.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_bytes()
    )

    def count_batch_trigrams(batches: Batches) -> Batches:
        for lang, rows in _group_by_language(batches):
            combined_text = b" ".join(rows["text"].to_pylist()).decode(errors="replace")
            trigrams, (counts,) = count_trigrams([combined_text])
            labels = pa.repeat(lang, len(trigrams))
            yield pa.record_batch(
                {"lang": labels, "trigram": trigrams, "count": counts}
            )

    def sum_vectors(batches: Batches) -> Batches:
        sums = {}
        for lang, rows in _group_by_language(batches):
            counts = rows["count"].to_numpy()[np.newaxis]
            (vector,) = bundle(rows["trigram"].to_numpy(), counts, dimensions, seed)
            sums[lang] = sums.get(lang, 0.0) + vector.astype(np.float64)
        for lang, vector in sums.items():
            labels = pa.repeat(lang, dimensions)
            yield pa.record_batch(
                {"lang": labels, "axis": np.arange(dimensions), "value": vector}
            )

    partial_counts = map_batches(
        labelled, count_batch_trigrams, "lang string, trigram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "trigram").agg(
        F.sum("count").alias("count")
    )
    profile_rows = (
        map_batches(total_counts, sum_vectors, "lang string, axis bigint, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    prototypes = np.array([row.vector for row in profile_rows]).reshape(
        len(profile_rows), dimensions
    )
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles([row.lang for row in profile_rows], prototypes, seed)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` columns, predicting from `text` only.

    The score is the cosine similarity to the nearest prototype, from 0 to 1, and ties go to the
    first language. A text that is null or has no letters gets `und` with score 0, as does every
    text if `profiles` has no languages.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: Collection[str] | None = None,
    min_score: float = 0.15,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in `allowed_languages` (default: all fitted ones).

    Drops texts that have no letters or score below `min_score`, such as other scripts, codes and
    texts too short to identify. A paragraph of prose scores above 0.5.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    languages = set(
        profiles.languages if allowed_languages is None else allowed_languages
    ) - {UNDETERMINED}
    return docs.filter(
        prediction["lang_pred"].isin(sorted(languages))
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    ship_library(spark)
    broadcast_profiles = spark.sparkContext.broadcast(profiles)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predict_batch = broadcast_profiles.value.closest
        return pa.array(
            [
                pred
                for batch in _iter_text_batches(texts)
                for pred in predict_batch(batch)
            ],
            result_type,
        )

    return predict(text_bytes())


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield decoded texts in small batches. A long text gets its own batch."""
    batch, batch_chars = [], 0
    for value in texts:
        text = value.as_py().decode(errors="replace")
        if len(batch) == _TEXT_BATCH_SIZE or (
            batch and batch_chars + len(text) > CHARACTERS_AT_ONCE
        ):
            yield batch
            batch, batch_chars = [], 0
        batch.append(text)
        batch_chars += len(text)
    if batch:
        yield batch


def _group_by_language(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))
