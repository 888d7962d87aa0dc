"""Document toxicity scoring and toxic span detection with a token-level CRF.

The conditional random field (CRF) needs token labels, but labels are usually per document, so it
is trained on weak labels: a token in a toxic document is labeled toxic if the word or one of its
prefixes is much rarer in non-toxic documents. Training uses a bounded sample. Scoring is a single
pass over every token of every document, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, octet_length, when

from ticktally.llm import crf
from ticktally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    normalize_code_points,
    from_binary,
    get_parent_indices,
    find_run_offsets,
    mix64,
    to_binary,
    to_struct_lists,
)
from ticktally.llm.frames import map_texts, deterministic_uniform
from ticktally.sources.storage import materialize

# Per-class limits on the training sample: document count and total text size in bytes.
SAMPLE_DOCS = 4000
SAMPLE_BYTES = 6 << 20

PREFIX_LENGTHS = (3, 4, 5, 6)
SUFFIX_LENGTHS = (3, 4)

# A word or prefix is a toxicity cue if its lift (toxic vs. non-toxic frequency ratio) reaches this
# minimum and the difference is significant at this level.
MIN_CUE_LIFT = 8
CUE_SIGNIFICANCE_LEVEL = 1e-6

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.5

_RESULT_SCHEMA = "struct<score:double,spans:array<struct<start:long,end:long>>>"


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch of texts. Tokens are case-insensitive runs of letters and digits."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Each token's row index into ``features``, which holds the word, prefix and suffix hashes.
    words: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: crf.Crf
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity ``score`` and toxic ``spans`` for each text."""
        tokens = _tokenize(texts)
        marginals = _predict_marginals(self.tagger, tokens)
        scores = _sigmoid(
            _compute_document_features(marginals, tokens.bounds) @ self.calibration
        )
        scores[np.diff(tokens.bounds) == 0] = 0.0
        return pa.StructArray.from_arrays(
            [scores, _extract_toxic_spans(marginals, tokens)], ["score", "spans"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    About ``sample_docs`` documents per class are sampled by a hash of their id, then limited to
    the whole texts that fit in ``sample_bytes``. Rows with a null id, label or text are ignored.
    An id with conflicting labels is treated as toxic, an id with multiple texts uses the last in
    byte order, and duplicate texts count once. If there are no toxic examples, the model
    classifies everything as non-toxic.
    """
    sample = _sample_training_data(docs, labels, sample_docs, sample_bytes)
    return _fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 and the toxic ``spans`` for each row's ``text``.

    A span is a run of tokens with a toxic probability of at least 0.5, given as ``start`` and
    exclusive ``end`` offsets in code points. Null texts and texts with no tokens score 0. Rows are
    scored independently, so duplicate rows and null ids are preserved. Existing ``score`` and
    ``spans`` columns are overwritten.
    """
    scored_df = docs.withColumn("spans", map_texts(model.judge, _RESULT_SCHEMA))
    return scored_df.withColumns(
        {"score": col("spans.score"), "spans": col("spans.spans")}
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs.where(map_texts(model.judge, _RESULT_SCHEMA)["score"] < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, most: int, most_bytes: int
) -> pa.Table:
    doc_labels_df = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .withColumn("draw", deterministic_uniform("doc_id"))
    )
    class_counts = dict(doc_labels_df.groupBy("toxic").count().collect())
    class_size = when(col("toxic"), class_counts.get(True, 0)).otherwise(
        class_counts.get(False, 0)
    )
    sampled_labels_df = doc_labels_df.where(col("draw") * class_size < most)
    texts_df = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    sampled_df = materialize(
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
    ).where(octet_length("text") <= most_bytes)

    sizes = sampled_df.select(
        "draw", "toxic", octet_length("text").alias("bytes")
    ).toArrow()
    sizes = sizes.to_pandas().sort_values("draw")
    over_budget = sizes[sizes.groupby("toxic")["bytes"].cumsum() > most_bytes]
    cutoffs = over_budget.groupby("toxic")["draw"].min().to_dict()
    cutoff = when(col("toxic"), cutoffs.get(True, 1.0)).otherwise(
        cutoffs.get(False, 1.0)
    )
    sample = sampled_df.where(col("draw") < cutoff).toArrow()
    return sample.sort_by([("draw", "ascending"), ("text", "ascending")])


def _fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    is_novel = _is_novel_text(_tokenize(texts), is_toxic)
    tokens = _tokenize(texts.filter(is_novel))
    is_toxic = is_toxic[is_novel]
    tagger = crf.fit(
        tokens.features,
        tokens.words,
        _derive_weak_labels(tokens, is_toxic),
        tokens.bounds,
    )
    doc_features = _compute_document_features(
        _predict_marginals(tagger, tokens), tokens.bounds
    )
    return ToxicityModel(tagger, _fit_calibration_weights(doc_features, is_toxic))


def _tokenize(texts: pa.Array) -> _Tokens:
    code_points, text_offsets = normalize_code_points(texts)
    boundaries = np.flatnonzero(np.diff(code_points > 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    encoded = to_binary(
        code_points[code_points > 0], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    token_offsets = np.searchsorted(starts, text_offsets)
    doc_starts = np.repeat(text_offsets[:-1], np.diff(token_offsets))
    features = _hash_features(*from_binary(encoded.dictionary, np.uint32))
    return _Tokens(
        token_offsets,
        starts - doc_starts,
        ends - doc_starts,
        encoded.indices.to_numpy(),
        features,
    )


def _hash_features(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word along with its prefixes and suffixes."""
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)
    positions = np.arange(len(code_points)) - np.repeat(starts, lengths)
    hash_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        mix64(((positions << 32) + code_points).view(np.uint64)), out=hash_sums[1:]
    )
    columns = [hash_sums[ends] - hash_sums[starts]]
    columns += [
        hash_sums[np.minimum(starts + n, ends)] - hash_sums[starts] + n
        for n in PREFIX_LENGTHS
    ]
    suffix_hash = np.zeros(len(starts), np.uint64)
    for n in range(1, max(SUFFIX_LENGTHS) + 1):
        suffix_hash = (
            suffix_hash + code_points.take(ends - n, mode="clip") * (lengths >= n)
        ) * GOLDEN_GAMMA
        if n in SUFFIX_LENGTHS:
            columns.append(suffix_hash)
    return np.stack(columns, axis=1)


def _is_novel_text(tokens: _Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the texts in which most word trigrams are first occurrences in their class.

    Used to drop near-duplicates. Otherwise every rare word in a heavily duplicated toxic text
    would be mistaken for a cue.
    """
    doc_indices = get_parent_indices(tokens.bounds)
    hashes = tokens.features[tokens.words, 0]
    trigrams = (
        (hashes * GOLDEN_GAMMA + np.roll(hashes, 1)) * GOLDEN_GAMMA
        + np.roll(hashes, 2)
        + is_toxic[doc_indices]
    )
    first_indices = np.unique(trigrams, return_index=True)[1]
    return 2 * np.bincount(
        doc_indices[first_indices], minlength=len(is_toxic)
    ) > np.diff(tokens.bounds)


def _derive_weak_labels(tokens: _Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Label tokens in toxic texts whose word or prefix is a cue, using a likelihood-ratio test."""
    doc_indices = get_parent_indices(tokens.bounds)
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(len(doc_indices), bool)
    vocab_size = len(tokens.features)
    pair_docs, pair_words = np.divmod(
        np.unique(doc_indices * vocab_size + tokens.words), vocab_size
    )
    prefix_hashes = tokens.features[:, : 1 + len(PREFIX_LENGTHS)]
    prefix_ids = np.unique(prefix_hashes, return_inverse=True)[1].reshape(
        prefix_hashes.shape
    )

    def count_prefixes(mask: np.ndarray) -> np.ndarray:
        doc_freqs = np.bincount(pair_words[mask], minlength=vocab_size)
        return np.bincount(
            prefix_ids.ravel(), np.repeat(doc_freqs, prefix_hashes.shape[1])
        )

    toxic_counts = count_prefixes(is_toxic[pair_docs])
    clean_counts = count_prefixes(~is_toxic[pair_docs])
    toxic_rate = is_toxic[pair_docs].mean()
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / (expected_rate * (toxic_counts + clean_counts))
        )
        for observed, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    meets_min_lift = (
        toxic_counts * (1 - toxic_rate) >= MIN_CUE_LIFT * clean_counts * toxic_rate
    )
    is_cue = meets_min_lift & (log_likelihood_ratio >= -np.log(CUE_SIGNIFICANCE_LEVEL))
    return is_cue[prefix_ids].any(axis=1)[tokens.words] & is_toxic[doc_indices]


def _predict_marginals(tagger: crf.Crf, tokens: _Tokens) -> np.ndarray:
    emissions = tagger.emissions(tokens.features)[tokens.words]
    return crf.compute_marginals(emissions, tagger.transition, tokens.bounds)[0]


def _compute_document_features(
    marginals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute per-document features: intercept, max marginal, log sum of squares and log length.

    Marginals are squared so that thousands of low-probability tokens do not add up to the weight
    of one high-probability token.
    """
    doc_indices = get_parent_indices(offsets)
    lengths = np.diff(offsets)
    max_marginals = np.zeros(len(lengths))
    np.maximum.at(max_marginals, doc_indices, marginals)
    sum_squares = np.bincount(doc_indices, marginals**2, minlength=len(lengths))
    return np.stack(
        [
            np.ones(len(lengths)),
            max_marginals,
            np.log1p(sum_squares),
            np.log1p(lengths),
        ],
        axis=1,
    )


def _fit_calibration_weights(
    doc_features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using Newton's method.

    Weights are regularized toward a prior under which one high-confidence toxic token makes the
    document toxic.
    """
    prior = np.array([-3.0, 3.0, 3.0, 0.0])
    weights = prior.copy()
    for _ in range(50):
        probs = _sigmoid(doc_features @ weights)
        gradient = doc_features.T @ (is_toxic - probs) - (weights - prior)
        neg_hessian = (doc_features.T * (probs * (1 - probs))) @ doc_features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1.0, np.abs(doc_features @ step).max(initial=0.0) / 2)
    return weights


def _extract_toxic_spans(marginals: np.ndarray, tokens: _Tokens) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    doc_indices = np.searchsorted(tokens.bounds, toxic_indices, side="right") - 1
    run_offsets = find_run_offsets(
        doc_indices, toxic_indices - np.arange(len(toxic_indices))
    )
    start = tokens.starts[toxic_indices[run_offsets[:-1]]]
    end = tokens.ends[toxic_indices[run_offsets[1:] - 1]]
    return to_struct_lists(
        len(tokens.bounds) - 1, doc_indices[run_offsets[:-1]], start=start, end=end
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
