"""Text quality classification with supervised subword embeddings (Joulin et al., 2017).

Each word n-gram and character n-gram is hashed to a learned embedding. A text's embeddings are
mean-pooled and passed through a softmax layer to get the probability that it is high quality.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from unspent.llm.corpus import SampleLimit
from unspent.llm.ragged import Ragged
from unspent.llm.softmax import softmax
from unspent.llm.text import to_code_points, hash_words
from unspent.llm.workers import BLOCK_BYTES, apply_text_udf
from unspent.operators.relational import materialize
from unspent.sources.files import scratch_space

BAD, GOOD = CLASSES = (0, 1)

# Character n-grams normalize all markup symbols to one character so that the model generalizes across them.
MARKUP = b"#*$%&|<>"
_MARKUP_TRANSLATION = np.frombuffer(
    bytes.maketrans(MARKUP, b"#" * len(MARKUP)), np.uint8
)


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashes words, word bigrams and character n-grams of the given sizes into ``2 ** bits`` buckets."""

    character_ngrams: tuple[int, ...] = (3, 4)
    bits: int = 18

    def of(self, texts: Ragged) -> list[Ragged]:
        """Return the bucket indices for each n-gram type."""
        words = hash_words(texts)
        chars = to_code_points(
            texts.with_values(_MARKUP_TRANSLATION.take(texts.values))
        )
        # A bigram's hash is the difference of its word hashes, so all doubled words, even unseen, share an embedding.
        bigram_starts = words.places(np.diff(words.owners(), append=-1) == 0)
        bigrams = bigram_starts.with_values(np.diff(words.values)[bigram_starts.values])
        ngrams = [words, bigrams, *map(chars.ngrams, self.character_ngrams)]
        return [hashes.buckets(self.bits) for hashes in ngrams]


@dataclass(frozen=True)
class QualityModel:
    """A trained model: one embedding per ``features`` bucket, plus the softmax layer's weights and bias."""

    features: SubwordFeatures
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of the ``GOOD`` class. Null or empty text gets the smoothed class prior."""
        # The output layer is linear, so apply it once to the embedding table instead of to each text's mean embedding.
        features = self.features
        bias = self.bias
        logit_tables = (self.embeddings @ self.output).T.copy()

        def predict_proba(texts: Ragged) -> pa.Array:
            bucket_ids = features.of(texts)
            sums = [
                sum(ids.reduce(np.add, table.take(ids.values)) for ids in bucket_ids)
                for table in logit_tables
            ]
            means = np.stack(sums) / np.maximum(
                sum(ids.lengths for ids in bucket_ids), 1
            )
            return pa.array(softmax(means.T + bias)[:, GOOD])

        return apply_text_udf(predict_proba, "double", text)


@dataclass(frozen=True)
class QualityClassifier:
    """Trains a ``QualityModel`` with stochastic gradient descent on labelled texts, sampled up to ``sample``."""

    features: SubwordFeatures = SubwordFeatures()
    sample: SampleLimit = SampleLimit()
    dimensions: int = 8
    n_steps: int = 8000
    learning_rate: float = 0.3
    seed: int = 0

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> QualityModel:
        """Train on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

        Other labels, including null, are ignored. A document with both labels is an example of each class.
        With no training examples, the model scores every text 0.5.
        """
        valid = labels.select(
            "doc_id", col(label_col).cast("int").alias("label")
        ).filter(col("label").isin(*CLASSES))
        valid = valid.distinct().join(docs.select("doc_id").distinct(), "doc_id")
        with scratch_space(docs.sparkSession, "quality") as scratch:
            sampled = materialize(
                valid.orderBy(xxhash64("doc_id"), "label").limit(self.sample.max_rows),
                scratch,
            )
            return self._descend(
                *self.sample.draw(
                    docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
                )
            )

    def _descend(self, texts: Ragged, labels: list[int]) -> QualityModel:
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((2**self.features.bits, self.dimensions), np.float32)
        output = rng.normal(
            0, self.dimensions**-0.5, (self.dimensions, len(CLASSES))
        ).astype(np.float32)
        # Fix the bias at the class priors so that a text isn't rejected just for containing unseen words.
        bias = np.log([1 + labels.count(label) for label in CLASSES], dtype=np.float32)

        n_epochs = math.ceil(self.n_steps / len(texts)) if len(texts) else 0
        epochs = (
            zip(self._shares(texts), labels, strict=True) for _ in range(n_epochs)
        )
        for step, ((buckets, weights), true_label) in enumerate(
            islice(chain.from_iterable(epochs), self.n_steps)
        ):
            vectors = embeddings.take(buckets, axis=0)
            mean_embedding = weights @ vectors
            error = softmax(mean_embedding @ output + bias)
            error[true_label] -= 1
            error *= self.learning_rate * (1 - step / self.n_steps)
            # Normalize the update so that the mean embedding moves equally far for long and short texts.
            embeddings[buckets] = vectors - np.outer(
                weights / (weights @ weights), output @ error
            )
            output -= np.outer(mean_embedding, error)
        return QualityModel(self.features, embeddings, output, bias)

    def _shares(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and relative frequencies. Not cached: they far exceed the text size."""
        for block in texts.blocks(BLOCK_BYTES):
            buckets, counts = Ragged.tally(*self.features.of(block))
            frequencies = counts / np.repeat(
                buckets.reduce(np.add, counts), buckets.lengths
            )
            yield from zip(
                buckets,
                buckets.with_values(frequencies.astype(np.float32)),
                strict=True,
            )
