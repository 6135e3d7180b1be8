"""Score toxicity from the k nearest labelled examples, which are returned as evidence.

With a full vocabulary, a document's neighbours would share its topic rather than its tone. The vocabulary is therefore
limited to words and stems that a likelihood-ratio test associates with the toxic label, plus one background term that
counts every word so that cosine similarity also reflects toxic term density. A stem pools word forms that are each too
rare to pass the test. Neighbour votes are weighted by inverse distance, and Platt scaling (Platt, 1999) fitted to
leave-one-out votes converts the toxic vote share into a probability.
"""

from __future__ import annotations

import itertools
import math
import operator
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    col,
    explode,
    length,
    lit,
    log,
    split,
    struct,
    when,
    xxhash64,
)

from riskflow.functions.literals import constant_array
from riskflow.llm.block_max import BlockMaxIndex, SparseVector
from riskflow.llm.examples import MAX_EXAMPLES, sample_labelled_examples, sigmoid
from riskflow.llm.frames import Materializer, scratch_tables
from riskflow.llm.text import WindowHash, map_text, word_hashes

_PREDICTION_SCHEMA = "score double, terms array<string>, evidence array<struct<example_id: long, cosine: double, toxic: double>>"
_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS, _STEM_MARK = (4, 5, 6), "*"
_SHORTEST_STEM = operator.itemgetter(slice(min(_STEM_LENGTHS)))
# Multiple-testing correction: stems multiply the terms tested, so their likelihood ratio must be higher by that factor.
_STEM_PENALTY = math.log(1 + len(_STEM_LENGTHS))
_SELECTION_PASSES = 2
_BACKGROUND_WEIGHT = 0.4
# The cosine distance at which a neighbour's vote weight is halved.
_HALF_WEIGHT_DISTANCE = 0.05


class TermFinder:
    """Counts terms, mapping each word to the first entry in ``terms`` that matches it or one of its stems."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}
        self._beginnings = frozenset(map(_SHORTEST_STEM, terms))

    def __call__(self, words: list[str]) -> Counter[int]:
        """Return term frequencies keyed by term index, ignoring out-of-vocabulary words."""
        candidates = itertools.compress(
            words, map(self._beginnings.__contains__, map(_SHORTEST_STEM, words))
        )
        counts = Counter()
        for word, count in Counter(candidates).items():
            if matches := self._numbers.keys() & _with_stems([word]):
                counts[min(map(self._numbers.get, matches))] += count
        return counts


class Vocabulary:
    """Converts text to an L2-normalised TF-IDF vector using square-root term frequencies."""

    def __init__(self, terms: Sequence[str], idf: Sequence[float]) -> None:
        self.terms = list(terms)
        self._find = TermFinder(terms)
        self._weights = np.append(idf, _BACKGROUND_WEIGHT)

    @classmethod
    def weighted_by(cls, docs: DataFrame, terms: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from ``terms`` (most discriminative first) with smoothed IDF over all of ``docs``.

        A term is dropped if every word it matches in ``docs`` maps to a higher-ranked term.
        """
        count_terms = TermFinder(terms)
        term_ids = map_text(
            lambda text: list(count_terms(_tokenize(text))), "text", "array<int>"
        )
        doc_freqs = sorted(
            docs.select(explode(term_ids).alias("term"))
            .groupBy("term")
            .count()
            .collect()
        )
        n_docs = docs.count()
        return cls(
            [terms[term_id] for term_id, _ in doc_freqs],
            [1 + math.log((1 + n_docs) / (1 + n)) for _, n in doc_freqs],
        )

    def vector(self, text: bytes) -> SparseVector:
        """Return the text's TF-IDF vector. The last entry is always the background term, even with no words."""
        words = _tokenize(text)
        term_ids, frequencies = np.array(
            [*sorted(self._find(words).items()), (len(self.terms), max(len(words), 1))]
        ).T
        weights = np.sqrt(frequencies) * self._weights[term_ids]
        return SparseVector(term_ids, weights / math.hypot(*weights))


@dataclass(frozen=True)
class KnnIndex:
    """A k-NN index of examples. Identical vectors share one entry, whose votes are split by label proportion."""

    index: BlockMaxIndex
    example_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    k: int

    def vote(
        self, vector: SparseVector, *, without: tuple[int, int] = (-1, 0)
    ) -> tuple[float, list[tuple]]:
        """Return the weighted toxic vote share of the ``k`` nearest examples, and the contributing entries.

        ``without`` excludes one example, identified by its entry index and label.
        """
        entries, cosines = self.index.nearest(vector, self.k + 1)
        is_held_out = entries == without[0]
        counts = self.n_examples[entries] - is_held_out
        toxic_rates = (self.n_toxic[entries] - is_held_out * without[1]) / np.maximum(
            counts, 1
        )
        n_votes = np.clip(self.k - (np.cumsum(counts) - counts), 0, counts)
        weights = n_votes / (1 - cosines + _HALF_WEIGHT_DISTANCE)
        evidence = [
            values[n_votes > 0].tolist()
            for values in (self.example_ids[entries], cosines, toxic_rates)
        ]
        return (
            float(np.average(toxic_rates, weights=weights)) if n_votes.any() else 0.0
        ), list(zip(*evidence))


@dataclass(frozen=True)
class ToxicityModel:
    """A nearest-neighbour classifier that is serialized with the tasks, so scoring requires no shuffle."""

    vocabulary: Vocabulary
    jury: KnnIndex
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        k: int = 9,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = 2000,
        min_lift: float = 20,
    ) -> ToxicityModel:
        """Fit the model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

        ``max_examples`` and ``max_terms`` limit the index size; see ``sample_labelled_examples`` for which labels are
        used. Document frequencies cover all of ``docs``. Near-duplicate examples are deduplicated so their words do
        not appear discriminative. With many examples even a weak association is significant, so a term must also be
        ``min_lift`` times as common in toxic examples as in clean ones.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            examples = materialize(
                _deduplicate_examples(
                    sample_labelled_examples(docs, labels, max_examples)
                )
            )
            vocabulary = Vocabulary.weighted_by(
                docs, _select_toxic_terms(examples, max_terms, min_lift, materialize)
            )
            vector = map_text(
                vocabulary.vector, "text", "terms array<long>, weights array<double>"
            )
            entries = (
                examples.select("doc_id", "label", vector.alias("vector"))
                .orderBy(xxhash64("doc_id", "vector"))
                .limit(max_examples)
                .groupBy("vector.terms", "vector.weights")
                .agg(F.min("doc_id").cast("long"), F.count("*"), F.sum("label"))
                .orderBy("terms", "weights")
                .toArrow()
            )
        vectors = [
            SparseVector(*(cell.values.to_numpy() for cell in row))
            for row in zip(*entries.columns[:2])
        ]
        index = BlockMaxIndex(vectors, len(vocabulary.terms) + 1)
        knn_index = KnnIndex(
            index, *(column.to_numpy() for column in entries.columns[2:]), k
        )
        return cls(vocabulary, knn_index, *_calibrate(knn_index, vectors))

    def judge(self, text: Column | str) -> Column:
        """Return a struct of each full text's ``score``, its matched ``terms``, and its neighbours as ``evidence``.

        Stems end in ``*``. The result depends only on the text; distance ties are broken by vector order. A null
        or empty text is scored like any text with no vocabulary terms. If there are no toxic examples, every
        score is 0.
        """

        def predict(vector: SparseVector) -> dict[str, Any]:
            toxic_share, evidence = self.jury.vote(vector)
            terms = [self.vocabulary.terms[term_id] for term_id in vector.terms[:-1]]
            return {
                "score": sigmoid(self.slope * toxic_share + self.intercept),
                "terms": terms,
                "evidence": evidence,
            }

        default_prediction = predict(self.vocabulary.vector(b""))

        def predict_text(text: bytes) -> dict[str, Any]:
            vector = self.vocabulary.vector(text)
            return predict(vector) if len(vector.terms) > 1 else default_prediction

        return map_text(predict_text, text, _PREDICTION_SCHEMA)


def _tokenize(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(text.decode(errors="replace").lower())


def _with_stems(words: list[str]) -> set[str]:
    distinct = set(words)
    return distinct.union(
        word[:size] + _STEM_MARK
        for word in distinct
        for size in _STEM_LENGTHS
        if size <= len(word)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash, which near-duplicates usually share."""
    hash_shingles = WindowHash(5)

    def compute_minhash(text: bytes) -> int:
        return int(
            hash_shingles(word_hashes(text))
            .view(np.int64)
            .min(initial=np.iinfo(np.int64).max)
        )

    grouped = examples.withColumn(
        "family", map_text(compute_minhash, "text", "long")
    ).groupBy("family", "label")
    return grouped.agg(F.min(struct("text", "doc_id")).alias("first")).select(
        "first.*", "label"
    )


def _select_toxic_terms(
    examples: DataFrame, max_terms: int, min_lift: float, materialize: Materializer
) -> list[str]:
    """Select the terms associated with toxic examples, most discriminative first.

    Common kinds of abuse mask rare ones, so toxic examples that contain none of the selected terms are tested
    separately in a second pass.
    """

    def count_docs_by_term(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.select(explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias(count_col))
        )

    # Return one string per text, since a whole batch of terms as Python objects would inflate worker memory.
    joined = map_text(
        lambda text: " ".join(_with_stems(_tokenize(text))), "text", "string"
    )
    terms = array_remove(split(joined, " "), "").alias("terms")
    clean, toxic = (
        examples.filter(col("label") == label).select(terms) for label in (0, 1)
    )
    n_clean = clean.count()
    clean_counts = materialize(count_docs_by_term(clean, "clean"))
    unmatched = materialize(toxic)
    selected = []
    for _ in range(_SELECTION_PASSES):
        counts = (
            count_docs_by_term(unmatched, "toxic")
            .filter("toxic > 1")
            .join(clean_counts, "term", "left")
            .fillna(0)
        )
        significant = _filter_significant_terms(
            counts, unmatched.count(), n_clean, min_lift
        ).limit(max_terms - len(selected))
        selected += [row.term for row in significant.collect()]
        unmatched = unmatched.filter(
            ~arrays_overlap("terms", constant_array(selected, "string"))
        )
    return selected


def _filter_significant_terms(
    counts: DataFrame, n_toxic: int, n_clean: int, min_lift: float
) -> DataFrame:
    """Keep high-lift terms whose likelihood ratio exceeds the example count, by descending ratio and then length."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    toxic, clean = col("toxic"), col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    penalty = when(col("term").endswith(_STEM_MARK), _STEM_PENALTY).otherwise(0)
    gain = split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)) - penalty
    exceeds_min_lift = toxic * n_clean > min_lift * clean * n_toxic
    significant = counts.filter(
        exceeds_min_lift & (gain > math.log(max(n_toxic + n_clean, 1)))
    )
    return significant.orderBy(gain.desc(), -length("term"), "term")


def _calibrate(
    knn_index: KnnIndex, vectors: Sequence[SparseVector]
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map leave-one-out vote shares to smoothed labels."""
    counts = np.stack(
        [knn_index.n_examples - knn_index.n_toxic, knn_index.n_toxic], axis=1
    )
    n_clean, n_toxic = counts.sum(axis=0)
    if not n_toxic:
        return 0.0, -math.inf
    entries, labels = np.nonzero(counts)
    toxic_shares = [
        knn_index.vote(vectors[entry], without=(entry, label))[0]
        for entry, label in zip(entries, labels)
    ]
    inputs = np.column_stack([toxic_shares, np.ones(len(toxic_shares))])
    weights = counts[entries, labels]
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(50):
        fitted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            weights * fitted * (1 - fitted)
        ) @ inputs + ridge * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - fitted)) - ridge * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])
