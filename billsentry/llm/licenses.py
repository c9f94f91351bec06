"""Paragraph-level licence notice detection.

A logistic regression over unigrams and bigrams classifies each paragraph as a licence family or
unknown. Its probabilities are calibrated by temperature scaling on held-out examples. A finding is
confirmed if the paragraph also contains most of the n-grams of one of that family's templates.

Spark ML fits the model on a bounded training set. The weights are then inlined as literals in a
single SQL expression, so scanning the corpus needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from billsentry.functions.columns import typed_literal, explode_range, alias_columns
from billsentry.llm import license_texts
from billsentry.llm.corpus import let, text_or_empty
from billsentry.storage.scratch import materialize

UNKNOWN = "unknown"

_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
_NOISY_VARIANTS = 9
_CLAUSE_WEIGHT = 4


@dataclass(frozen=True)
class LicenseSettings:
    """Paragraph delimiter, detection thresholds and training set limits."""

    # A regular expression. For hard-wrapped text, use r"\n\s*\n".
    paragraph_break: str = "\n"
    min_probability: float = 0.5
    # Minimum fraction of a template's unigrams and bigrams that a paragraph must contain.
    min_similarity: float = 0.75
    background_paragraphs: int = 2000
    max_features: int = 4000


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier with one weight per n-gram and family. ``UNKNOWN`` is the first family."""

    families: list[str]
    ngrams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    temperature: float = 1.0

    def logits(self, ngrams: Column) -> Column:
        """Return each family's intercept plus the weights of the distinct in-vocabulary n-grams."""
        features = array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(self.ngrams))
        )
        weights = typed_literal(
            dict(zip(self.ngrams, self.weights)), "map<string, array<double>>"
        )
        return aggregate(
            features,
            typed_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(acc, weights[ngram], lambda x, y: x + y),
        )

    def probabilities(self, text: Column) -> Column:
        """Return the calibrated probability of each family for a paragraph."""
        return _softmax(self.logits(_ngrams(text)), lit(self.temperature))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, confirmed ``licenses`` and all ``findings``.

    A finding has a zero-based ``paragraph`` index, the predicted ``family``, its ``probability``,
    the ``similarity`` to the closest template and a ``confirmed`` flag. ``license`` is the family
    of the most probable confirmed finding, or ``UNKNOWN``; ties go to the earliest paragraph.

    If ``model`` is omitted, one is trained on ``build_training_examples`` for these documents. Null
    or empty text has no findings. Duplicate rows and null IDs are preserved. Empty input produces
    empty output.
    """
    model = model or train_classifier(build_training_examples(docs, settings), settings)
    templates = _template_ngrams(docs.sparkSession)

    def classify(paragraph: Column, index: Column) -> Column:
        return _classify_paragraph(paragraph, index, model, templates, settings)

    paragraphs = split(text_or_empty(), settings.paragraph_break)
    # Wrap the findings in a generator so Spark evaluates them once, not once per reference.
    findings = explode(array(array_compact(transform(paragraphs, classify))))
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    best_index = (
        array_position(confirmed.probability, array_max(confirmed.probability)) - 1
    )
    summary = alias_columns(
        license=coalesce(get(confirmed.family, best_index.cast("int")), lit(UNKNOWN)),
        licenses=sort_array(array_distinct(confirmed.family)),
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", *summary, "findings"
    )


def build_training_examples(
    docs: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> DataFrame:
    """Build labelled paragraphs (``family``, ``text``) for ``train_classifier``.

    Combines the built-in texts, noisy variants with some words replaced, and up to
    ``background_paragraphs`` corpus paragraphs without notice keywords, labelled unknown.
    """
    spark = docs.sparkSession
    examples = [
        *license_texts.templates(),
        *((UNKNOWN, t) for t in license_texts.unknown_texts()),
    ]
    # Oversample standalone sentences, since each licence name already appears in many formats.
    standalone_texts = [
        *license_texts.HARD_NEGATIVES,
        *sum(license_texts.CLAUSES.values(), []),
    ]
    num_variants = (
        when(col("text").isin(standalone_texts), _CLAUSE_WEIGHT).otherwise(1)
        * _NOISY_VARIANTS
    )

    def add_noise(word: Column, index: Column) -> Column:
        should_replace = (col("variant") > 0) & (
            xxhash64("text", "variant", index) % 12 == 0
        )
        return when(should_replace, "other").otherwise(word)

    augmented = (
        _create_examples_df(spark, examples)
        .withColumn("variant", explode_range(num_variants))
        .select(
            "family",
            array_join(transform(split("text", " "), add_noise), " ").alias("text"),
        )
    )
    return augmented.union(_sample_negatives(docs, settings))


def train_classifier(
    examples: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> LicenseModel:
    """Train on 80% of a bounded table of ``family`` and ``text``, and calibrate on the rest."""
    examples = materialize(
        examples.dropna(subset=["family", "text"])
        .repartition(1)
        .sortWithinPartitions("family", "text")
        .select(
            "family",
            array_distinct(_ngrams(col("text"))).alias("ngrams"),
            (monotonically_increasing_id() % 5 == 0).alias("held_out"),
        )
    ).coalesce(1)
    families = [
        UNKNOWN,
        *sorted(set(examples.agg(collect_set("family")).first()[0]) - {UNKNOWN}),
    ]
    label = array_position(lit(families), col("family")) - 1
    examples, vocabulary = examples.withColumn("label", label), _build_vocabulary(
        examples, settings
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, maxIter=40, standardization=False
    )
    lr_model = regression.fit(vectorizer.transform(examples.filter(~col("held_out"))))
    weights = lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    model = LicenseModel(
        families, vocabulary, weights, lr_model.interceptVector.toArray().tolist()
    )
    return replace(
        model, temperature=_calibrate_temperature(model, examples.filter("held_out"))
    )


def _ngrams(text: Column) -> Column:
    """Extract lowercase unigrams and bigrams, keeping duplicates."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
        return concat(words, bigrams)

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return let(words, append_bigrams)


def _build_vocabulary(examples: DataFrame, settings: LicenseSettings) -> list[str]:
    """Return the top notice n-grams, with those common in negatives first for faster lookup."""
    is_unknown = col("family") == UNKNOWN
    ngram_counts = (
        examples.select("family", explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(
            *alias_columns(
                in_notices=count_if(~is_unknown), elsewhere=count_if(is_unknown)
            )
        )
        .filter(col("in_notices") > 0)
    )
    top_ngrams = ngram_counts.orderBy(desc("in_notices"), "ngram").take(
        settings.max_features
    )
    return [row.ngram for row in sorted(top_ngrams, key=lambda row: -row.elsewhere)]


def _calibrate_temperature(model: LicenseModel, held_out: DataFrame) -> float:
    """Return the temperature that maximizes log-likelihood on the held-out examples."""
    label_probability = _softmax(col("logits"), col("temperature"))[col("label")]
    return (
        held_out.withColumn("logits", model.logits(col("ngrams")))
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .groupBy("temperature")
        .agg(F.sum(log(label_probability)).alias("likelihood"))
        .agg(coalesce(max_by("temperature", "likelihood"), lit(1.0)))
        .first()[0]
    )


def _softmax(logits: Column, temperature: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda total: transform(exp_logits, lambda x: x / total))

    return let(transform(logits, lambda logit: exp(logit / temperature)), normalize)


def _classify_paragraph(
    text: Column,
    index: Column,
    model: LicenseModel,
    templates: Column,
    settings: LicenseSettings,
) -> Column:
    """Return a paragraph's finding, or null if it is unknown or below ``min_probability``."""

    def build_finding(probabilities: Column) -> Column:
        probability = array_max(probabilities)
        family = lit(model.families)[array_position(probabilities, probability) - 1]
        similarity = let(
            _ngrams(text),
            lambda ngrams: _template_similarity(ngrams, templates[family]),
        )
        finding = alias_columns(
            paragraph=index,
            family=family,
            probability=probability,
            similarity=similarity,
            confirmed=similarity >= settings.min_similarity,
        )
        is_notice = (family != UNKNOWN) & (probability >= settings.min_probability)
        return when(is_notice, struct(*finding))

    return let(model.probabilities(text), build_finding)


def _template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the largest fraction of any template's n-grams contained in ``ngrams``."""
    containment_scores = transform(
        templates,
        lambda template: size(array_intersect(ngrams, template)) / size(template),
    )
    return coalesce(array_max(containment_scores), lit(0.0))


def _template_ngrams(spark: SparkSession) -> Column:
    """Build a map literal from each family to its templates' n-grams."""
    by_family = defaultdict(list)
    templates = _create_examples_df(spark, list(license_texts.templates()))
    distinct_ngrams = array_distinct(_ngrams(col("text")))
    for family, ngrams in templates.select("family", distinct_ngrams).collect():
        by_family[family].append(ngrams)
    return typed_literal(by_family, "map<string, array<array<string>>>")


def _sample_negatives(docs: DataFrame, settings: LicenseSettings) -> DataFrame:
    """Sample documents by hash and take one paragraph from each, excluding possible notices."""
    sample_hash = xxhash64("doc_id", "text")
    paragraphs = split(text_or_empty(), settings.paragraph_break)
    sampled_paragraph = let(
        paragraphs, lambda items: items[pmod(col("draw"), size(items))]
    )
    fraction = min(1.0, settings.background_paragraphs / max(docs.count(), 1))
    return (
        docs.select("text", sample_hash.alias("draw"))
        .filter(F.abs(col("draw") / 2.0**63) < fraction)
        .select(lit(UNKNOWN).alias("family"), sampled_paragraph.alias("text"), "draw")
        .filter(~col("text").rlike(license_texts.NOTICE_KEYWORD_PATTERN))
        .orderBy("draw")
        .limit(settings.background_paragraphs)
        .drop("draw")
    )


def _create_examples_df(
    spark: SparkSession, examples: list[tuple[str, str]]
) -> DataFrame:
    rows = [{"family": family, "text": text} for family, text in examples]
    return spark.tvf.inline(
        typed_literal(rows, "array<struct<family: string, text: string>>")
    )
