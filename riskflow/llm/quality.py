"""Score text quality from document-level surface statistics with an interpretable additive model."""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from riskflow.llm.additive import AdditiveModel, BoostingSettings
from riskflow.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from riskflow.llm.text import map_text, utf8, values_of, split_words

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            set(string.ascii_letters) | set(map(chr, range(128, 256))),
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            set(string.punctuation) - set(_PROSE_PUNCTUATION),
        )
    ],
    np.int64,
)


class TextFeatures(NamedTuple):
    """Language-agnostic text statistics. Non-ASCII bytes count as letters."""

    letter_share: float
    capital_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    log_words: float
    word_length: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    log_words_per_line: float
    finished_line_share: float
    distinct_line_share: float
    compressed_share: float

    @classmethod
    def of(cls, text: bytes) -> TextFeatures:
        """Extract features from the full text. All features are 0 if it has no words."""
        if not (words := split_words(text)):
            return cls(*[0.0] * len(cls._fields))
        word_counts = Counter(words)
        lines = list(filter(None, map(bytes.strip, text.splitlines())))
        n_bytes = sum(map(len, words))
        return cls(
            *(
                _BYTE_CLASSES
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / n_bytes
            ).tolist(),
            log_words=math.log(len(words)),
            word_length=n_bytes / len(words),
            distinct_word_share=len(word_counts) / len(words),
            top_word_share=max(word_counts.values()) / len(words),
            stutter_share=sum(map(operator.eq, words, words[1:])) / len(words),
            log_words_per_line=math.log(len(words) / len(lines)),
            finished_line_share=sum(line[-1] in b'.!?"' for line in lines) / len(lines),
            distinct_line_share=sum(map(len, set(lines))) / sum(map(len, lines)),
            compressed_share=len(zlib.compress(text, 1)) / len(text),
        )


@dataclass(frozen=True)
class QualityModel:
    """A text quality classifier. Its lookup tables (a few kilobytes) ship with tasks, so scoring needs no shuffle."""

    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        settings: BoostingSettings = BoostingSettings(),
    ) -> QualityModel:
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 means high quality).

        Features are extracted in Spark, and the lookup tables are fitted on at most ``max_examples`` rows. See
        ``sample_labelled_examples`` for which labels are used. With no examples, every text that has words scores 1.
        """
        features = map_text(TextFeatures.of, "text", "array<double>").alias("features")
        examples = (
            sample_labelled_examples(docs, labels, max_examples)
            .select(features, "label")
            .distinct()
        )
        sample = (
            examples.orderBy(xxhash64("features", "label"))
            .limit(max_examples)
            .toArrow()
        )
        feature_matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(TextFeatures._fields))
        )
        model = AdditiveModel.fit(feature_matrix, sample["label"].to_numpy(), settings)
        if not len(sample):
            model.intercept = math.inf
        return cls(model)

    def judge(self, text: Column | str) -> Column:
        """Return a struct of each text's ``score`` and ``weakest``, the feature or feature pair that lowers it most.

        The result depends only on the full text. A null text or one without words scores 0, with a null ``weakest``.
        """
        term_names = pa.array(
            [
                " & ".join(TextFeatures._fields[idx] for idx in term)
                for term in self.additive.tables
            ]
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            features = np.array([TextFeatures.of(text) for text in values_of(texts)])
            is_blank = ~features.any(axis=1)
            scores = np.where(is_blank, 0.0, self.additive.probabilities(features))
            weakest_idx = pa.array(
                self.additive.contributions(features).argmin(axis=1), mask=is_blank
            )
            return pa.StructArray.from_arrays(
                [scores, term_names.take(weakest_idx)], ["score", "weakest"]
            )

        return arrow_udf(score_batch, "score double, weakest string")(utf8(text))
