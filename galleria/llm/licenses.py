"""License detection with a trained paragraph classifier, using only column expressions.

A sparse multinomial logistic regression on unigrams and bigrams assigns each paragraph a license
family or ``unknown``. The temperature and the ``unknown`` bias are calibrated on held-out
examples. A prediction is confirmed only if the paragraph also resembles a template of that family.
The model is embedded in the query plan as a literal, so scanning requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.llm.corpus import let, nested_literal, checkpoint, text_or_empty
from galleria.llm.license_texts import (
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    OTHER_LICENSE_NAMES,
    LICENSE_PASSAGES,
)
from galleria.operators.frames import aliased_columns

UNKNOWN = "unknown"
LICENSE_FAMILIES = (UNKNOWN, *dict.fromkeys([*LICENSE_NAMES, *LICENSE_PASSAGES]))
BACKGROUND_PARAGRAPHS = 2000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

# English stop words. They appear in features only as part of a bigram with a non-stop word.
_STOP_WORDS = (
    "a all an and any are as at be by can for has if in into is it may no not of on one or that "
    "the this to under was with without you"
).split()
# Corpus paragraphs with these keywords might be notices, so they aren't used as negative examples.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights?\b|rechte|droits|derechos|permi|public|gpl|\bcc|apache|bsd"
)
# Matches a line break unless it follows a hard-wrapped line.
_PARAGRAPH_BREAK_PATTERN = r"(?dm)\n(?<!^.{59,99}[^.;!?\r\n]\r?\n)"
_VARIANTS_PER_NOTICE = 3
_VARIANTS_PER_PASSAGE = 24
_WORD_DROPOUT_RATE = 0.15
_MIN_EXCERPT_LENGTH = 12


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated ``intercepts`` and n-gram ``weights``, each with one logit per license family."""

    intercepts: list[float]
    weights: dict[str, list[float]]


def fit_license_model(
    docs: DataFrame,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    reg_param: float = 0.001,
    seed: int = DEFAULT_SEED,
) -> LicenseModel:
    """Train the classifier on variants of standard notices, holding out a third for calibration.

    Up to ``background_paragraphs`` paragraphs sampled across the corpus serve as negative examples.
    """
    paragraphs = sample_paragraphs(docs, background_paragraphs, seed)
    background = paragraphs.filter(~F.col("text").rlike(_LEGAL_KEYWORD_PATTERN))
    background = background.withColumn(
        "variant", SeededRandom(seed, "text").below("variant", 3)
    )
    examples = _generate_training_notices(docs.sparkSession, seed).unionByName(
        background, allowMissingColumns=True
    )
    examples = examples.select(
        *aliased_columns(
            is_notice=F.col("label").isNotNull(), label=F.coalesce("label", F.lit(0))
        ),
        *aliased_columns(
            held_out=F.col("variant") % 3 == 2,
            grams=let(_words(F.col("text")), _extract_ngrams),
        ),
    )
    examples = checkpoint(
        examples.repartition(1).sortWithinPartitions("label", "grams")
    ).coalesce(1)

    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vectorizer = vectorizer.fit(examples.filter("is_notice"))
    examples = vectorizer.transform(examples)
    lr = LogisticRegression(
        family="multinomial", regParam=reg_param, elasticNetParam=0.9
    )
    lr_model = lr.setMaxIter(40).fit(examples.filter("NOT held_out"))

    held_out = lr_model.transform(examples.filter("held_out")).select(
        "rawPrediction", "label"
    )
    inverse_temperature, bias = _fit_calibration(
        *map(np.array, zip(*held_out.collect()))
    )
    weights = zip(
        vectorizer.vocabulary,
        inverse_temperature * lr_model.coefficientMatrix.toArray().T,
    )
    return LicenseModel(
        (inverse_temperature * lr_model.interceptVector.toArray() + bias).tolist(),
        {ngram: row.round(4).tolist() for ngram, row in weights if row.any()},
    )


def sample_paragraphs(
    docs: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``count`` rows and return one random paragraph from each as ``text``.

    The result does not depend on how the input is partitioned.
    """
    rng = SeededRandom(seed, "doc_id", "text")
    paragraph = let(
        _split_paragraphs(text_or_empty()),
        lambda paragraphs: paragraphs[rng.below("paragraph", F.size(paragraphs))],
    )
    candidates = docs.select(
        *aliased_columns(turn=rng.bits("background"), text=paragraph)
    )
    return candidates.orderBy("turn", "text").limit(count).select("text")


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect license notices and add or replace the ``notices`` and ``license`` columns.

    Each line break ends a paragraph unless the line is hard-wrapped, meaning it has 60 to 100
    characters and ends mid-sentence. ``notices`` has one entry per paragraph assigned to a known
    family: the 1-based paragraph number, the family, its probability, the similarity to the
    family's closest template, and ``confirmed``, which is true if both scores meet their thresholds.

    ``license`` is the family of the most probable confirmed notice, with ties going to the earliest
    paragraph. It is ``unknown`` if no notice is confirmed, including for null or empty text. Rows
    are processed independently.
    """

    def detect_notice(paragraph: Column, index: Column) -> Column:
        def build_notice(prediction: Column, ngrams: Column) -> Column:
            similarity = _template_similarity(prediction["family"], ngrams)
            confirmed = (prediction["probability"] >= min_probability) & (
                similarity >= min_similarity
            )
            fields = aliased_columns(
                paragraph=index + 1,
                family=prediction["family"],
                probability=prediction["probability"],
            )
            fields += aliased_columns(similarity=similarity, confirmed=confirmed)
            return F.when(prediction["family"] != UNKNOWN, F.struct(*fields))

        def classify(ngrams: Column) -> Column:
            return let(
                _predict_family(model, ngrams),
                lambda prediction: build_notice(prediction, ngrams),
            )

        def classify_if_in_vocabulary(words: Column) -> Column:
            """Skip paragraphs with no vocabulary word, as the intercepts alone favor ``unknown``."""
            has_vocabulary_word = F.exists(words, lambda word: word.isin(vocabulary))
            return F.when(has_vocabulary_word, let(_extract_ngrams(words), classify))

        return let(_words(paragraph), classify_if_in_vocabulary)

    def sort_key(notice: Column) -> Column:
        uncertainty = 1 - notice["probability"]
        fields = aliased_columns(
            doubt=uncertainty, paragraph=notice["paragraph"], family=notice["family"]
        )
        return F.when(notice["confirmed"], F.struct(*fields))

    vocabulary = sorted(set(" ".join(model.weights).split()) - set(_STOP_WORDS))
    notices = F.array_compact(
        F.transform(_split_paragraphs(text_or_empty()), detect_notice)
    )
    top_family = F.coalesce(
        F.array_min(F.transform("notices", sort_key))["family"], F.lit(UNKNOWN)
    )
    return docs.withColumn("notices", notices).withColumn("license", top_family)


def _split_paragraphs(text: Column) -> Column:
    return F.split(text, _PARAGRAPH_BREAK_PATTERN)


def _words(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[a-z0-9\xDF-\xFF]++"), 0)


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""

    def ngrams_at(word: Column, index: Column) -> Column:
        next_word = F.get(words, index + 1)
        is_content_word = ~word.isin(_STOP_WORDS)
        next_is_content_word = ~next_word.isin(_STOP_WORDS)
        bigram = F.concat(word, F.lit(" "), next_word)
        return F.array(
            F.when(is_content_word, word),
            F.when(is_content_word | next_is_content_word, bigram),
        )

    return F.array_distinct(F.array_compact(F.flatten(F.transform(words, ngrams_at))))


def _predict_family(model: LicenseModel, ngrams: Column) -> Column:
    """Return the family with the highest logit and its softmax probability."""
    weights = nested_literal(model.weights, "map<string, array<double>>")
    logits = F.aggregate(
        F.array_compact(
            F.transform(ngrams, lambda ngram: F.try_element_at(weights, ngram))
        ),
        nested_literal(model.intercepts, "array<double>"),
        lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b),
    )

    def top_prediction(logits: Column) -> Column:
        max_logit = F.array_max(logits)
        sum_exp = F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        family = nested_literal(LICENSE_FAMILIES, "array<string>")[
            F.array_position(logits, max_logit) - 1
        ]
        return F.struct(*aliased_columns(family=family, probability=1 / sum_exp))

    return let(logits, top_prediction)


def _template_similarity(family: Column, ngrams: Column) -> Column:
    """Return the highest n-gram overlap coefficient between a paragraph and the family's templates.

    The paragraph's size is floored at ``_MIN_EXCERPT_LENGTH``, so very short excerpts score lower.
    """
    templates = {
        name: [*LICENSE_NAMES.get(name, ()), *LICENSE_PASSAGES.get(name, ())]
        for name in LICENSE_FAMILIES
    }

    def overlap(template: Column) -> Column:
        excerpt_length = F.greatest(F.size(ngrams), F.lit(_MIN_EXCERPT_LENGTH))
        return F.size(F.array_intersect(template, ngrams)) / F.least(
            F.size(template), excerpt_length
        )

    family_templates = nested_literal(templates, "map<string, array<string>>")[family]
    return F.array_max(
        F.transform(
            family_templates,
            lambda text: let(let(_words(text), _extract_ngrams), overlap),
        )
    )


def _generate_training_notices(spark: SparkSession, seed: int) -> DataFrame:
    """Generate numbered variants of labeled notices with word dropout, keeping the name intact."""
    base_examples = [
        dict(
            label=LICENSE_FAMILIES.index(family),
            parts=[prefix, name, suffix],
            n=_VARIANTS_PER_NOTICE,
        )
        for family, names in {**LICENSE_NAMES, UNKNOWN: OTHER_LICENSE_NAMES}.items()
        for name, (prefix, suffix) in product(names, NOTICE_TEMPLATES)
    ] + [
        dict(
            label=LICENSE_FAMILIES.index(family),
            parts=[passage, "", ""],
            n=_VARIANTS_PER_PASSAGE,
        )
        for family, passages in {**LICENSE_PASSAGES, UNKNOWN: HARD_NEGATIVES}.items()
        for passage in passages
    ]
    examples_array = nested_literal(
        base_examples, "array<struct<label:int, parts:array<string>, n:int>>"
    )
    variants = spark.range(0, 1, 1, 1).select(F.inline(examples_array))
    variants = variants.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    )

    def keep_word(word: Column) -> Column:
        random_value = SeededRandom(seed, "parts", "variant", word).uniform("loss")
        return (F.col("variant") == 0) | (random_value > _WORD_DROPOUT_RATE)

    prefix, name, suffix = (F.col("parts")[i] for i in range(3))
    text = F.concat_ws(
        " ",
        F.filter(_words(prefix), keep_word),
        name,
        F.filter(_words(suffix), keep_word),
    )
    return variants.select("label", "variant", text.alias("text"))


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid search for the inverse temperature and ``unknown`` bias that minimize held-out log loss."""

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        scaled = params[0] * logits + params[1]
        return (
            np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(logits)), labels]
        ).mean()

    biases = np.outer(np.linspace(-3, 3, 13), np.array(LICENSE_FAMILIES) == UNKNOWN)
    return min(product(np.geomspace(0.5, 2, 9), biases), key=log_loss)
