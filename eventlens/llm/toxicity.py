"""Score documents for toxicity using weak supervision.

1. Lexicons are learned from the labelled documents, if any, and added to the given `voters`.
2. The voters are applied to all documents, and a label model estimates their accuracies and
   dependencies from the votes. Known labels anchor the estimates.
3. A logistic regression on words and stems is trained on the label model's posteriors, so it
   generalises to terms no voter covers. Scoring uses only this classifier and the text.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import mix64
from eventlens.llm.frames import deduplicate_by_id, stored
from eventlens.llm.label_model import LabelModel, logistic
from eventlens.llm.shingles import shingle_sets
from eventlens.llm.texts import split_batches, sanitize_text, with_computed_columns
from eventlens.llm.voters import STEM_CHARS, Terms, Voters

# At most 24 voters including the learned ones, which bounds the number of vote patterns.
MAX_INPUT_VOTERS = 14

_HIGH_PRECISION_LEXICONS = ("learned 1", "learned 2", "learned 3")
_AMBIGUOUS_LEXICONS = ("learned, ambiguous 1", "learned, ambiguous 2")
_HIGH_PRECISION_THRESHOLD = 0.9
# Minimum log-likelihood ratio to select a term; about one in 100,000 reaches it by chance.
_MIN_EVIDENCE = 9.0
# Repetition is a signal, but term frequency is capped so no single text makes a term look toxic.
_USES_PER_TEXT = 3
_MIN_TOXIC_TEXTS = 3
_MIN_LEXICON_PRECISION = 0.5
_MIN_FEATURE_PRECISION = 0.35
_NUM_MINHASHES = 6
_DENSITY_WORDS = 100
_COUNT_CHUNK_BYTES = 2**22

_REGULARISATION = 0.05
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with two `weights` per term, for its presence and its density."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: Voters
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `predicted`, overwriting any columns with these names.

        Each row is scored independently on its full text. Null text is treated as empty.
        """
        terms = pa.array(self.terms, "string")
        weights = self.weights
        bias = self.bias

        def score_batch(column: pa.Array) -> dict:
            doc_idx, term_idx, density = _extract_term_features(column, terms)
            term_logits = weights[0, term_idx] + weights[1, term_idx] * density
            return {
                "score": logistic(bias + np.bincount(doc_idx, term_logits, len(column)))
            }

        scored = with_computed_columns(
            docs, sanitize_text(), score_batch, "score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    max_examples: int = 60_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model to `docs`. `labels` (`doc_id`, `toxic` 0 or 1) may cover any subset.

    The label model is fitted on all documents. The lexicons and the classifier are trained on at
    most `max_examples` documents, with half that budget for labelled ones, and each select up to
    `max_terms` terms.

    Null labels are treated as unknown, and conflicting labels resolve to toxic. Rows with a null
    `doc_id` are skipped, and duplicate ids keep the greatest text. Other columns are ignored.
    """
    if len(voters.names) > MAX_INPUT_VOTERS:
        raise ValueError(f"at most {MAX_INPUT_VOTERS} voters can be given")
    texts = deduplicate_by_id(docs.select("doc_id", sanitize_text().alias("text")))
    known_labels = labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    )
    examples = _sample_training_examples(texts, known_labels, max_examples)

    learned_terms = _select_toxic_terms(
        examples.filter("label IS NOT NULL"), _MIN_LEXICON_PRECISION, max_terms
    )
    voters = replace(
        voters, lexicons={**voters.lexicons, **_build_lexicons(learned_terms)}
    )
    label_model = _fit_label_model(texts, known_labels, voters)

    def compute_soft_labels(column: pa.Array) -> dict:
        return {"label": label_model.posterior(voters.vote(column))}

    examples = stored(
        with_computed_columns(
            examples, F.col("text"), compute_soft_labels, "label double"
        ),
        "examples",
    )
    terms = sorted(
        {
            *voters.terms,
            *_select_toxic_terms(examples, _MIN_FEATURE_PRECISION, max_terms),
        }
    )
    return ToxicityModel(terms, *_fit_classifier(examples, terms), voters, label_model)


def _sample_training_examples(
    texts: DataFrame, known_labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts with their `label` and remove near-duplicates using MinHash.

    Without deduplication, every word of a heavily duplicated toxic document would look toxic.
    """
    ids = texts.select("doc_id").join(known_labels, "doc_id", "left")
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**30) / 2**30
    counts = dict(ids.groupBy(F.isnull("label")).count().collect())
    strata = [
        ids.filter(
            (F.isnull("label") == unlabelled)
            & (sample_key * counts.get(unlabelled, 0) < max_examples)
        )
        .orderBy(sample_key, "doc_id")
        .limit(max_examples // 2)
        for unlabelled in (False, True)
    ]
    sampled_texts = texts.join(F.broadcast(strata[0].union(strata[1])), "doc_id")
    sample = stored(
        with_computed_columns(
            sampled_texts, F.col("text"), _compute_minhashes, "marks array<long>"
        ),
        "sample",
    )

    buckets = sample.select("doc_id", F.posexplode("marks")).groupBy("pos", "col")
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = F.broadcast(min_id_counts.filter(F.col("count") == _NUM_MINHASHES))
    return sample.join(canonical_ids, "doc_id", "left_semi").drop("marks")


def _compute_minhashes(column: pa.Array) -> dict:
    shingles, offsets = shingle_sets(column, 5)
    signatures = np.zeros((len(column), _NUM_MINHASHES), np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    for i in range(_NUM_MINHASHES):
        shingles = mix64(shingles)
        signatures[non_empty, i] = np.minimum.reduceat(
            shingles.view(np.int64), offsets[non_empty]
        )
    return {"marks": list(signatures)}


def _select_toxic_terms(
    examples: DataFrame, min_precision: float, max_terms: int
) -> dict[str, float]:
    """Return the terms significantly overrepresented in toxic texts, mapped to their precision.

    Terms are ordered by descending log-likelihood ratio. `label` may be a soft label in [0, 1].
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
            terms = Terms(chunk["text"])
            doc_idx, term_idx, counts = terms.counts(terms.distinct)
            uses = np.minimum(counts, _USES_PER_TEXT)
            labels = chunk["label"].to_numpy()[doc_idx]
            stats = {"uses": uses, "toxic_uses": uses * labels, "toxic_texts": labels}
            sums = {
                name: np.bincount(term_idx, values, len(terms.distinct)).astype(float)
                for name, values in stats.items()
            }
            yield pa.record_batch({"term": terms.distinct, **sums}).filter(
                sums["uses"] > 0
            )

    schema = "term string, uses double, toxic_uses double, toxic_texts double"
    partial_counts = examples.mapInArrow(count_terms, schema)
    sum_exprs = [F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    counts = stored(
        partial_counts.groupBy("term").agg(*sum_exprs).filter("uses > 1"), "term-counts"
    )
    totals = counts.agg(*sum_exprs).first()
    base_rate = ((totals.toxic_uses or 0) + 1) / ((totals.uses or 0) + 2)
    uses = F.col("uses")
    toxic_uses = F.col("toxic_uses")

    def compute_llr_component(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (uses * rate))
        ).otherwise(0.0)

    llr = compute_llr_component(toxic_uses, base_rate) + compute_llr_component(
        uses - toxic_uses, 1 - base_rate
    )
    significant_terms = counts.filter(
        (toxic_uses >= (base_rate + min_precision * (1 - base_rate)) * uses)
        & (llr >= _MIN_EVIDENCE)
        & (F.round("toxic_texts") >= _MIN_TOXIC_TEXTS)
    )
    top_terms = significant_terms.orderBy(F.round(llr, 6).desc(), "term").take(
        max_terms
    )
    return {row.term: row.toxic_uses / row.uses for row in top_terms}


def _build_lexicons(precision_by_term: dict[str, float]) -> dict[str, list[str]]:
    """Assign terms round-robin to lexicons of similar precision.

    A stem and its words are correlated, so they go into the same lexicon.
    """
    high_precision = cycle(_HIGH_PRECISION_LEXICONS)
    ambiguous = cycle(_AMBIGUOUS_LEXICONS)
    lexicon_by_stem, lexicons = {}, defaultdict(list)
    for term, precision in precision_by_term.items():
        stem = term[:STEM_CHARS]
        if stem not in lexicon_by_stem:
            lexicon_by_stem[stem] = next(
                high_precision if precision >= _HIGH_PRECISION_THRESHOLD else ambiguous
            )
        lexicons[lexicon_by_stem[stem]].append(term)
    return lexicons


def _fit_label_model(
    texts: DataFrame, known_labels: DataFrame, voters: Voters
) -> LabelModel:
    """Fit the label model on vote pattern counts. The number of voters bounds the rows collected."""
    bit_positions = np.arange(len(voters.names))

    def encode_votes(column: pa.Array) -> dict:
        return {"votes": (voters.vote(column) << bit_positions).sum(axis=1)}

    doc_votes = with_computed_columns(
        texts, F.col("text"), encode_votes, "votes long"
    ).select("doc_id", "votes")
    patterns = (
        doc_votes.join(known_labels, "doc_id", "left")
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in patterns.columns)
    return LabelModel.fit(votes[:, None] >> bit_positions & 1, counts, labels)


def _extract_term_features(
    column: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term features as parallel arrays of text index, term index and density."""
    terms = Terms(column)
    doc_idx, term_idx, counts = terms.counts(vocabulary)
    return doc_idx, term_idx, counts / (1 + terms.word_counts[doc_idx] / _DENSITY_WORDS)


def _fit_classifier(examples: DataFrame, terms: list[str]) -> tuple[np.ndarray, float]:
    vocabulary = pa.array(terms, "string")

    def extract_features(column: pa.Array) -> dict:
        doc_idx, term_idx, density = _extract_term_features(column, vocabulary)
        offsets = np.searchsorted(doc_idx, np.arange(len(column) + 1)).astype(np.int32)
        return {
            "numbers": pa.ListArray.from_arrays(offsets, term_idx.astype(np.int32)),
            "density": pa.ListArray.from_arrays(offsets, density.astype(np.float32)),
        }

    schema = "numbers array<int>, density array<float>"
    features = (
        with_computed_columns(examples, F.col("text"), extract_features, schema)
        .drop("text")
        .toArrow()
    )
    features = features.sort_by("doc_id")
    term_idx, density = (
        features[name].combine_chunks() for name in ("numbers", "density")
    )
    return _fit_logistic_regression(
        term_idx.value_parent_indices().to_numpy(),
        term_idx.flatten().to_numpy(),
        density.flatten().to_numpy(),
        features["label"].to_numpy(),
        len(terms),
    )


def _fit_logistic_regression(
    doc_idx: np.ndarray,
    term_idx: np.ndarray,
    density: np.ndarray,
    labels: np.ndarray,
    num_terms: int,
) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy against soft `labels` using resilient backpropagation (Rprop).

    Weights are regularised towards their mean, since every term was selected as a toxicity signal.
    """
    params = np.zeros(2 * num_terms + 1)
    weights = params[:-1].reshape(2, num_terms)
    step_sizes = np.full(len(params), 0.1)
    prev_signs = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        term_logits = weights[0, term_idx] + weights[1, term_idx] * density
        errors = (
            logistic(params[-1] + np.bincount(doc_idx, term_logits, len(labels)))
            - labels
        )
        gradients = [
            np.bincount(term_idx, errors[doc_idx] * feature, num_terms)
            for feature in (1, density)
        ]
        prior_mean = 0.99 * weights.sum(axis=1, keepdims=True) / max(num_terms, 1)
        # A pseudo-observation with no terms and a label of 0.1 keeps the bias finite.
        bias_gradient = errors.sum() + logistic(params[-1]) - 0.1
        signs = np.sign(
            np.append(
                gradients + _REGULARISATION * (weights - prior_mean), bias_gradient
            )
        )
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        params -= prev_signs * step_sizes
    return weights, float(params[-1])
