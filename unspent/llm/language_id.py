"""Language identification using multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty yields
a sparse model. Scores are calibrated by temperature scaling on a held-out set.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rlike, struct, when

from unspent.llm.corpus import SampleLimit
from unspent.llm.ragged import Ragged, to_struct_array
from unspent.llm.softmax import fit_temperature, softmax
from unspent.llm.text import to_code_points, to_lowercase
from unspent.llm.workers import BLOCK_BYTES, bucket_counts, apply_text_udf

UNDETERMINED = "und"
LETTER = r"\p{L}"

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TfIdf:
    """Lower-cased character n-grams of the given sizes, hashed into ``2 ** bits`` buckets and weighted by ``idf``."""

    sizes: tuple[int, ...] = (1, 2, 3)
    bits: int = 18
    idf: np.ndarray | None = None

    def fit(self, docs: DataFrame) -> "TfIdf":
        """Compute the inverse document frequencies over all of ``docs``."""
        doc_count_bucket = 2**self.bits

        def extract_buckets(texts: Ragged) -> np.ndarray:
            return np.concatenate(
                [self._counted(texts)[0].values, np.full(len(texts), doc_count_bucket)]
            )

        frequencies = bucket_counts(docs, extract_buckets, doc_count_bucket + 1)
        idf = (
            np.log(
                (1 + frequencies[doc_count_bucket])
                / (1 + frequencies[:doc_count_bucket])
            )
            + 1
        )
        return replace(self, idf=idf.astype(np.float32))

    def of(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct buckets and their L2-normalized TF-IDF values."""
        buckets, counts = self._counted(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(buckets.values)
        norms = np.sqrt(buckets.reduce(np.add, values**2), dtype=np.float32)
        return buckets, values / np.repeat(norms, buckets.lengths)

    def _counted(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        code_points = to_code_points(to_lowercase(texts))
        return Ragged.tally(
            *(code_points.ngrams(size).buckets(self.bits) for size in self.sizes)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier. ``weights`` has a row per active bucket in ``buckets`` and a column per language."""

    features: TfIdf
    languages: tuple[str, ...]
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely ``language`` and its calibrated probability, ``score``.

        Ties are broken alphabetically. Returns ``und`` with score 0 for a text that is null or
        has no letters, and for every text if the model had no training data.
        """
        unknown = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        prediction = apply_text_udf(
            self._likeliest, "struct<language: string, score: double>", text
        )
        return when(rlike(text, lit(LETTER)), prediction).otherwise(unknown)

    def _likeliest(self, texts: Ragged) -> pa.Array:
        buckets, values = self.features.of(texts)
        bucket_to_row = np.full(2**self.features.bits, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        rows = bucket_to_row.take(buckets.values)
        active_indices = buckets.places(rows >= 0)
        terms = (
            self.weights.take(rows[active_indices.values], axis=0)
            * values[active_indices.values, None]
        )
        logits = np.stack(
            [active_indices.reduce(np.add, column) for column in terms.T], axis=1
        )
        probabilities = softmax(logits / self.temperature)
        language = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return to_struct_array(language=language, score=probabilities.max(axis=1))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trains a ``LanguageModel``.

    Attributes:
        sample: Size limit for the training sample. Document frequencies are computed over all labelled texts.
        calibration_share: Fraction of the sample held out to fit the temperature.
        alpha, beta: The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: Elastic-net regularization strengths.
    """

    features: TfIdf = TfIdf()
    sample: SampleLimit = SampleLimit()
    calibration_share: float = 0.2
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01

    def fit(self, docs: DataFrame, label: str = "lang") -> LanguageModel:
        """Train on the documents that have a non-null ``label`` and at least one letter in their text."""
        labelled = (
            docs.select("text", col(label).alias("label"))
            .dropna()
            .filter(col("text").rlike(LETTER))
        )
        vectorizer = self.features.fit(labelled)
        texts, labels = self.sample.draw(labelled)
        languages, targets = np.unique(labels, return_inverse=True)

        examples: list[Example] = []
        for block in texts.blocks(BLOCK_BYTES):
            buckets, values = vectorizer.of(block)
            examples += zip(buckets, buckets.with_values(values), strict=True)
        n_holdout = int(self.calibration_share * len(examples))
        weights = self._follow_the_leader(
            examples[n_holdout:], targets[n_holdout:], len(languages)
        )
        logits = np.array(
            [values @ weights[buckets] for buckets, values in examples[:n_holdout]]
        )
        temperature = fit_temperature(
            logits.reshape(n_holdout, len(languages)), targets[:n_holdout]
        )
        active_buckets = np.flatnonzero(weights.any(axis=1))
        return LanguageModel(
            vectorizer,
            tuple(languages.tolist()),
            active_buckets,
            weights[active_buckets],
            temperature,
        )

    def _follow_the_leader(
        self, examples: list[Example], targets: np.ndarray, n_classes: int
    ) -> np.ndarray:
        linear_term = np.zeros((2**self.features.bits, n_classes), np.float32)
        gradient_norm = np.zeros_like(linear_term)
        for _ in range(self.epochs):
            for (buckets, values), true_class in zip(examples, targets, strict=True):
                old_linear_term = linear_term.take(buckets, axis=0)
                old_norm = gradient_norm.take(buckets, axis=0)
                weights = self._leader(old_linear_term, old_norm)
                error = softmax(values @ weights)
                error[true_class] -= 1
                gradient = np.outer(values, error)
                gradient_norm[buckets] = new_norm = np.sqrt(old_norm**2 + gradient**2)
                linear_term[buckets] = (
                    old_linear_term
                    + gradient
                    - (new_norm - old_norm) / self.alpha * weights
                )
        return self._leader(linear_term, gradient_norm)

    def _leader(self, linear_term: np.ndarray, gradient_norm: np.ndarray) -> np.ndarray:
        """Solve for the FTRL weights that minimize the cumulative linearized loss plus regularization."""
        return (np.clip(linear_term, -self.l1, self.l1) - linear_term) / (
            (self.beta + gradient_norm) / self.alpha + self.l2
        )
