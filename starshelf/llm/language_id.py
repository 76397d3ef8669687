"""Identify the language of a text from its likelihood under per-language unigram models.

All languages share one fixed vocabulary of byte pieces, and each has its own probability for every
piece. A text's likelihood is summed over all its segmentations with the forward algorithm, so no
single tokenization biases the result towards a language. Probabilities are learned by expectation
maximisation, as in a unigram language model (Kudo, "Subword Regularization", 2018).
"""

from collections.abc import Collection, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import WordCache, list_offsets, use_small_batches
from starshelf.llm.expressions import text_or_empty
from starshelf.llm.lattice import Vocabulary, build_lattices
from starshelf.sources.scratch import materialize

UNDETERMINED = "und"
# Above this cardinality, labels are unlikely to be languages and the model would not fit in memory.
MAX_LANGUAGES = 1_000
# Fraction of each language's probability mass spread uniformly to cover unseen pieces.
SMOOTHING = 0.01

# A word is a run of letters and combining marks. Runs longer than 64 characters are split.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,63}"
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a `log_probs` matrix of shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_languages(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Learn piece probabilities from the `text` and `lang` columns.

    Languages with more than `documents_per_language` rows are downsampled to about that many
    whole documents by hashing `doc_id`; the priors use all rows, including duplicates.
    Rows with a null label or no letters are skipped, and if no rows remain, the model has no
    languages. Other columns are ignored.
    """
    use_small_batches(labelled_docs.sparkSession)
    examples = labelled_docs.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}"))
    doc_counts = dict(sorted(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    # Start with all segmentations weighted equally.
    log_probs = np.zeros((vocabulary.size, len(doc_counts)))
    if not doc_counts:
        return LanguageModel(vocabulary, (), np.zeros(0), log_probs)

    lang_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    rate = F.lit([documents_per_language / count for count in doc_counts.values()])[
        lang_index
    ]
    sample = examples.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS))
        < rate * _SAMPLING_BUCKETS
    )
    words = sample.select(
        lang_index.alias("language"), F.explode(_words()).alias("word")
    )
    word_counts = materialize(words.groupBy("language", "word").count())
    for _ in range(iterations):
        piece_counts = _expected_counts(word_counts, vocabulary, log_probs)
        probs = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
        log_probs = np.log((1 - SMOOTHING) * probs + SMOOTHING / vocabulary.size)
    log_priors = np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values()))
    return LanguageModel(vocabulary, tuple(doc_counts), log_priors, log_probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as `lang_pred` and its probability as `score`.

    Only `text` is read, without truncation. Text that is null or has no letters gets 'und' and a
    score of 0, as does every text if the model has no languages. Ties are broken by language
    name. Duplicate rows are preserved, and empty input returns no rows. Existing `lang_pred` and
    `score` columns are overwritten; other columns pass through.
    """
    predicted = docs.drop("lang_pred", "score").withColumn(
        "lang_pred", _prediction(docs, model)
    )
    scored = predicted.withColumn("score", F.col("lang_pred.score"))
    return scored.withColumn("lang_pred", F.col("lang_pred.language"))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted to be in one of `languages` with a score of at least `min_score`.

    Defaults to all languages in the model. Rows whose text is null or has no letters are dropped.
    """
    prediction = _prediction(docs, model)
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return docs.filter(
        prediction["language"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step. The result has the shape of `log_probs` regardless of the number of words."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (astuple(vocabulary), log_probs)
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie, current_log_probs = broadcast_model.value
            for lang_index in batch["language"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["language"], lang_index))
                piece_counts = sum(
                    lattice.expected_counts(
                        current_log_probs[:, lang_index],
                        group["count"][rows].to_numpy(),
                    )
                    for rows, lattice in build_lattices(
                        group["word"], Vocabulary(*trie)
                    )
                )
                piece_ids = np.flatnonzero(piece_counts)
                yield pa.record_batch(
                    {
                        "cell": piece_ids * current_log_probs.shape[1] + lang_index,
                        "n": piece_counts[piece_ids],
                    }
                )

    partial_counts = word_counts.mapInArrow(count_pieces, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    broadcast_model.unpersist()
    counts = np.zeros(log_probs.size)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(log_probs.shape)


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    use_small_batches(docs.sparkSession)
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))
    cache = WordCache()

    def score_words(words: pa.Array) -> pa.Array:
        trie, languages, _, log_probs = broadcast_model.value
        scores = np.empty((len(words), len(languages)))
        for rows, lattice in build_lattices(words, Vocabulary(*trie), len(languages)):
            scores[rows] = lattice.log_likelihoods(log_probs)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(languages))

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        _, languages, log_priors, _ = broadcast_model.value
        # Pieces never span words, so a text's likelihood is the product of its word likelihoods.
        cached_scores, word_indices = cache.look_up(texts.flatten(), score_words)
        word_scores = cached_scores.flatten().to_numpy().reshape(-1, len(languages)).T

        lengths = np.diff(list_offsets(texts))
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        text_scores = [
            np.bincount(text_indices, scores[word_indices], len(texts))
            for scores in word_scores
        ]
        log_joint = np.column_stack(text_scores) + log_priors
        score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
        best = np.where(lengths > 0, log_joint.argmax(axis=1), len(languages))
        columns = [
            pa.array([*languages, UNDETERMINED]).take(best),
            pa.array(score * (lengths > 0)),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    return predict(_words())
