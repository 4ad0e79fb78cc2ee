"""Toxicity scoring with weak supervision.

Cheap labeling functions vote on every document: hand-written lexicons, regex patterns, and lexicons
mined from any available labels. A label model estimates their accuracies and correlations from the
votes on the whole corpus, and converts the votes into soft labels. A logistic regression is then
trained on the soft labels, using terms mined from them too, so it also learns from unlabelled
documents and generalizes beyond the labeling functions. Only this classifier is used for scoring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from clickhub.llm.label_model import (
    ABSTAIN,
    NEGATIVE,
    POSITIVE,
    UNLABELLED,
    LabelModel,
    sigmoid,
)
from clickhub.llm.lexicons import Lexicon, EncodedTerms, mine_lexicons
from clickhub.llm.tables import Renamed, hash_sample
from clickhub.llm.words import map_texts
from clickhub.sources.scratch import materialize, scratch_scope

# Common abusive words, by category and language.
SEED_LEXICONS = {
    "insults": "cretin dumbass idiot idiot* imbecile jerk loser losers moron moron* stupid".split(),
    "contempt": "clown disgusting filth garbage pathetic scum scumbag trash worthless".split(),
    "profanity": "asshol* bastard bitch bullshit fuck fuck* motherfuck* shit shitty".split(),
    "german": "abschaum arschloch dummkopf hurensohn mistkerl trottel vollidiot".split(),
    "french": "abruti connard connasse crétin enculé imbécile salaud salope".split(),
    "spanish": "cabrón estúpid* gilipollas imbécil mierda pendej* puta".split(),
}
# Regexes for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)you(?:'re| are) (?:such )?an? (?:fool|joke|disgrace|waste|liar)",
    "threat": r"(?i)(?:i will|i'll|gonna|going to) (?:kill|hurt|beat|destroy) you",
    "dismissal": r"(?i)shut up|go to hell|kill yourself|nobody likes you|i hate you",
    "masked_profanity": r"(?i)f\*+c?k|sh[*!1]t[ .,!]|b[*!1]tch|a[*$]{2}hole",
}
# A lexicon votes if it matches at least this fraction of a text's words.
_VOTE_DENSITY_THRESHOLD = 0.004
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon and pattern, plus two over all lexicons combined."""

    lexicons: dict[str, Lexicon]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *PATTERNS, "repeated_abuse", "little_abuse"]

    def vote(self, texts: pa.Array) -> np.ndarray:
        hits, densities = EncodedTerms(texts).hits(list(self.lexicons.values()))
        dense = densities >= _VOTE_DENSITY_THRESHOLD
        matches = _pattern_matches(texts)
        is_positive = np.column_stack(
            [dense[:, :-1], matches, dense[:, -1] & (hits[:, -1] > 1)]
        )
        is_negative = ~dense[:, -1] & ~matches.any(axis=1)
        return np.column_stack(
            [
                np.where(is_positive, POSITIVE, ABSTAIN),
                np.where(is_negative, NEGATIVE, ABSTAIN),
            ]
        )

    def pattern(self, text: Column) -> Column:
        """Encode all votes on a text as the digits of a base-3 integer."""
        return map_texts(
            lambda texts: pa.array(self.vote(texts) @ self._digits()), "long", text
        )

    def votes_of(self, patterns: np.ndarray) -> np.ndarray:
        return patterns[:, None] // self._digits() % 3

    def _digits(self) -> np.ndarray:
        return 3 ** np.arange(len(self.names))


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier lexicons and weights, plus labeling functions and label model for inspection."""

    lexicons: list[Lexicon]
    weights: np.ndarray
    voters: LabelingFunctions
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        lexicons, weights = self.lexicons, self.weights
        return map_texts(
            lambda texts: pa.array(
                sigmoid(_extract_features(texts, lexicons) @ weights)
            ),
            "double",
            text,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on all documents, using ``labels`` with an id and ``toxic`` as 0 or 1.

    The label model is fitted on the votes for every document. Lexicon mining and classifier
    training each use at most ``max_examples`` distinct texts, sampled by hash.

    Labels may be sparse or empty. Null, conflicting and unmatched labels are ignored, and documents
    with a null id are treated as unlabelled. A null text is treated as empty.
    """
    table = Renamed.of(docs, text_column)
    text = coalesce("value", lit(""))
    # Deduplicate by text hash so that large groups of duplicates don't bias the model.
    docs = table.rows.select(table.name_of(id_column), text, xxhash64(text))
    docs = docs.toDF("id", "text", "text_id")
    with scratch_scope():
        gold_labels = _average_labels_by_text(
            docs, labels.select(id_column, "toxic").toDF("id", "toxic")
        )
        mined = mine_lexicons(_sample_examples(docs, gold_labels, max_examples))
        labeling_fns = LabelingFunctions(
            SEED_LEXICONS | {f"mined_{name}": terms for name, terms in mined.items()}
        )

        votes = docs.select(
            "text_id", labeling_fns.pattern(col("text")).alias("pattern")
        ).distinct()
        votes = materialize(
            votes.join(gold_labels.where("label IN (0, 1)"), "text_id", "left")
        )
        label_model = _fit_label_model(votes, labeling_fns)

        @arrow_udf("double")
        def posterior(patterns: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(labeling_fns.votes_of(patterns.to_numpy()))
            )

        soft_labels = votes.select(
            "text_id", coalesce("label", posterior("pattern")).alias("label")
        )
        examples = _sample_examples(docs, soft_labels, max_examples)
        seed_terms = [term for lexicon in SEED_LEXICONS.values() for term in lexicon]
        lexicons = [seed_terms, *mine_lexicons(examples).values()]
        return ToxicityModel(
            lexicons, _fit_classifier(examples, lexicons), labeling_fns, label_model
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the full text. A null text gets the same score as an empty one.
    """
    table = Renamed.of(docs, text_column)
    scored = table.rows.withColumn("score", model.score(col("value")))
    return table.restore(
        scored, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below 0.5, unchanged."""
    table = Renamed.of(docs, text_column)
    return table.restore(table.rows.where(model.score(col("value")) < 0.5))


def _average_labels_by_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels_by_id = labels.groupBy("id").agg(
        avg(col("toxic").cast("double")).alias("label")
    )
    labelled = docs.join(labels_by_id.where("label IN (0, 1)"), "id")
    return materialize(labelled.groupBy("text_id").agg(avg("label").alias("label")))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` texts with their labels. The limit also caps the broadcast size."""
    sampled = docs.join(broadcast(hash_sample(labels, "text_id", limit)), "text_id")
    return materialize(
        sampled.dropDuplicates(["text_id"]).select("text_id", "text", "label")
    )


def _fit_label_model(votes: DataFrame, labeling_fns: LabelingFunctions) -> LabelModel:
    label = coalesce(col("label").cast("int"), lit(UNLABELLED)).alias("label")
    counts = votes.groupBy("pattern", label).count().toArrow()
    counts = counts.sort_by([("pattern", "ascending"), ("label", "ascending")])
    patterns, labels, counts = (column.to_numpy() for column in counts.columns)
    return LabelModel.fit(labeling_fns.votes_of(patterns), counts, labels)


def _pattern_matches(texts: pa.Array) -> np.ndarray:
    """Return a text-by-pattern match matrix. A combined regex filters out most texts first."""

    def match_regex(strings: pa.Array, pattern: str) -> np.ndarray:
        mask = pc.match_substring_regex(strings, pattern).fill_null(False)
        return mask.to_numpy(zero_copy_only=False)

    combined_pattern = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
    candidates = np.flatnonzero(match_regex(texts, combined_pattern))
    matches = np.zeros((len(texts), len(PATTERNS)), bool)
    for i, pattern in enumerate(PATTERNS.values() if len(candidates) else ()):
        matches[candidates, i] = match_regex(texts.take(candidates), pattern)
    return matches


def _extract_features(texts: pa.Array, lexicons: list[Lexicon]) -> np.ndarray:
    """Build features: intercept, repetition and density (overall and per lexicon), and patterns."""
    hits, density = (stats[:, ::-1] for stats in EncodedTerms(texts).hits(lexicons))
    scaled_density = np.minimum(density / (2 * _VOTE_DENSITY_THRESHOLD), 1)
    return np.column_stack(
        [
            np.ones(len(texts)),
            scaled_density * (hits > 1),
            scaled_density,
            _pattern_matches(texts),
        ]
    )


def _fit_classifier(examples: DataFrame, lexicons: list[Lexicon]) -> np.ndarray:
    """Fit a logistic regression on soft labels using Newton's method.

    The weights are regularized towards a prior that flags repeated, dense abuse. Without training
    data, the result equals that prior.
    """
    features = map_texts(
        lambda texts: pa.array(list(_extract_features(texts, lexicons))),
        "array<double>",
        col("text"),
    )
    table = examples.select("text_id", features.alias("features"), "label").toArrow()
    table = table.sort_by("text_id")
    weights = prior = np.zeros(_extract_features(pa.array([""]), lexicons).shape[1])
    prior[:2] = -4, 8
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(prior))
    )
    for _ in range(100):
        scores = sigmoid(feature_matrix @ weights)
        gradient = feature_matrix.T @ (
            scores - table["label"].to_numpy()
        ) + _L2_PENALTY * (weights - prior)
        hessian = (
            feature_matrix.T * (scores * (1 - scores))
        ) @ feature_matrix + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).sum() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights
