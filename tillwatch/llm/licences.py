"""Detect licence notices with a paragraph classifier, using only DataFrame and SQL functions.

A multinomial logistic regression over unigrams and bigrams predicts a licence family or ``unknown``.
Its probabilities are calibrated on held-out examples. A prediction is confirmed only if the paragraph
also contains most of one of the family's notices, or grants rights under one of its names. The model
is embedded in the query plan as a literal, so inference is one narrow stage with no Python UDFs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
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
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.batches import quoted_col, sanitize_text
from tillwatch.llm.licence_templates import (
    NEGATION_PATTERN,
    GRANT_PATTERN,
    UNKNOWN,
    TemplateMatcher,
    generate_labelled_paragraphs,
    templates,
)
from tillwatch.llm.tables import ScratchDir, sample_by_content

# A newline ends a paragraph after a sentence or before a blank line; otherwise it is a line wrap.
# "Rights reserved" stays attached to the notice that follows it, which may grant those rights.
PARAGRAPH_BREAK = (
    r"\n(?<!(?i:rights reserved)\.?\s{1,4})(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"
)

# Capture the granted licence: the rest of the sentence after a grant phrase. The lookbehind for a
# negation is slow, so it only runs where a grant phrase begins.
_GRANTED_LICENCE_PATTERN = rf"(?is)(?<![a-z])(?={GRANT_PATTERN})(?<!{NEGATION_PATTERN}){GRANT_PATTERN}(.*?)(?:[.;](?:\s|\z)|\z)"

# Paragraphs with these keywords might be notices, so they aren't used as examples of plain prose.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|permission|proprietary|public domain|redistribut"
)


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Training settings. ``sample_rows`` caps the labelled examples; every n-gram in their wordings is a feature."""

    sample_rows: int = 20_000
    penalty: float = 2e-4
    iterations: int = 40


@dataclass(frozen=True)
class LicenceModel:
    """Classifier weights per n-gram and family, most frequent n-gram first. The first family is ``unknown``."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, TemplateMatcher]
    temperature: float = 1.0


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal column with a single ``from_json`` call."""
    return from_json(lit(json.dumps(value)), data_type)


def _create_literal_df(
    spark: SparkSession, rows: list[tuple[str, ...]], *columns: str
) -> DataFrame:
    exploded = spark.range(1, numPartitions=1).select(
        explode(_nested_literal(rows, "array<array<string>>"))
    )
    return exploded.select(
        *(col("col")[i].alias(name) for i, name in enumerate(columns))
    )


def _ngrams_sql(text: str) -> str:
    """Return SQL for a text's unigrams and bigrams. The one-element array ensures it is split only once."""
    unigrams = rf"array_remove(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), '')"
    bigrams = "transform(words, (word, at) -> concat(word, ' ', get(words, at + 1)))"
    return f"transform(array({unigrams}), words -> concat(words, {bigrams}))[0]"


def _distinct_ngrams(text: str) -> Column:
    return array_distinct(array_compact(expr(_ngrams_sql(text))))


def _split_paragraphs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    paragraphs = posexplode(split(sanitize_text(text), PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    return docs.select(quoted_col(doc_id).alias("id"), paragraphs)


def build_training_examples(
    docs: DataFrame,
    text: str = "text",
    sample_rows: int = 1000,
    sample_chars: int = 1000,
) -> DataFrame:
    """Build labelled examples by combining licence templates with prose sampled from the corpus.

    The sample has at most ``sample_rows`` paragraphs of up to ``sample_chars`` characters each.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    sampled_texts = texts.filter(
        pmod(xxhash64("text"), lit(docs.count() // sample_rows + 1)) == 0
    )
    prose = _split_paragraphs(sampled_texts, "text", "text").select("text")
    prose = prose.filter(
        length("text").between(1, sample_chars)
        & ~col("text").rlike(_LEGAL_KEYWORD_PATTERN)
    )
    sample = [
        row.text for row in sample_by_content(prose, "text", 1.0, sample_rows).collect()
    ]
    return _create_literal_df(
        docs.sparkSession,
        list(generate_labelled_paragraphs(sample)),
        "wording",
        "prose",
        "family",
    )


def train_licence_model(
    examples: DataFrame,
    family_templates: dict[str, TemplateMatcher] | None = None,
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceModel:
    """Fit the classifier on 80% of ``examples`` (wording, prose, family) and calibrate it on the rest.

    Each paragraph combines its prose and wording, but the vocabulary comes only from the wordings.
    ``family_templates`` maps each family to its templates; any other family is labelled unknown.
    Null texts are treated as empty.
    """
    spark, family_templates = examples.sparkSession, family_templates or templates()
    families = [UNKNOWN, *family_templates]
    template_rows = [
        (wording,)
        for matcher in family_templates.values()
        for wording in matcher.names + matcher.notices
    ]
    ngrams_by_text = dict(
        _create_literal_df(spark, template_rows, "text")
        .select("text", _distinct_ngrams("text"))
        .collect()
    )
    matchers = {
        name: TemplateMatcher(
            *([ngrams_by_text[text] for text in texts] for texts in matcher)
        )
        for name, matcher in family_templates.items()
    }

    family_position = array_position(
        _nested_literal(families, "array<string>"), col("family")
    )
    dataset = examples.select(
        sanitize_text("wording").alias("wording"),
        concat_ws(" ", "prose", "wording").alias("text"),
        greatest(family_position - 1, lit(0)).cast("int").alias("label"),
    )
    fraction = config.sample_rows / (dataset.count() or 1)
    dataset = sample_by_content(dataset, "text", fraction, config.sample_rows).select(
        "text",
        "label",
        _distinct_ngrams("wording").alias("own"),
        _distinct_ngrams("text").alias("grams"),
        (monotonically_increasing_id() % 5 == 4).alias("held_out"),
    )
    with ScratchDir(spark, "licence-examples") as scratch:
        dataset = scratch.store(dataset).coalesce(1)
        vectorizer = CountVectorizer(
            inputCol="own", outputCol="features", vocabSize=2**31 - 1
        )
        vectorizer = vectorizer.fit(dataset).setInputCol("grams")
        lr_model = LogisticRegression(
            family="multinomial",
            regParam=config.penalty,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=config.iterations,
        ).fit(vectorizer.transform(dataset.filter("NOT held_out")))
        weights = lr_model.coefficientMatrix.toArray().T.round(3).tolist()
        template_ngrams = {
            ngram for ngrams in ngrams_by_text.values() for ngram in ngrams
        }
        ngram_weights = {
            ngram: w
            for ngram, w in zip(vectorizer.vocabulary, weights, strict=True)
            if any(w)
        }
        ngram_weights |= dict.fromkeys(
            sorted(template_ngrams - ngram_weights.keys()), [0.0] * lr_model.numClasses
        )
        intercepts = lr_model.interceptVector.toArray().round(3).tolist()
        model = LicenceModel(families, intercepts, ngram_weights, matchers)
        return _calibrate(model, dataset.filter("held_out"))


def _with_logits(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``known`` (in-vocabulary n-grams) and ``logits``. ``explode`` stops Spark from inlining either."""
    vocabulary_sql = ", ".join(f"'{ngram}'" for ngram in model.weights)
    known_sql = f"array_distinct(filter({_ngrams_sql('text')}, gram -> gram IN ({vocabulary_sql})))"
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    logits = aggregate(
        "known",
        _nested_literal(model.intercepts, "array<double>"),
        lambda acc, ngram: zip_with(
            acc, weights[ngram], lambda total, weight: total + weight
        ),
    )
    with_known = paragraphs.withColumn("known", explode(array(expr(known_sql))))
    return with_known.withColumn("logits", explode(array(logits)))


def _calibrate(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Grid-search the temperature and the ``unknown`` intercept shift to minimise held-out log loss."""
    grid = (
        _with_logits(held_out.select("text", "label"), model)
        .selectExpr(
            "label",
            "logits",
            "explode(array(0.5D, 0.7D, 1D, 1.4D, 2D, 3D)) AS temperature",
        )
        .selectExpr("*", "explode(sequence(-3, 3)) AS shift")
        .withColumn(
            "scaled",
            expr(
                "transform(logits, (x, at) -> (x + IF(at = 0, shift, 0)) / temperature)"
            ),
        )
    )
    loss = expr(
        "sum(ln(aggregate(scaled, 0D, (total, x) -> total + exp(x - scaled[label]))))"
    )
    losses = grid.groupBy("temperature", "shift").agg(loss).collect()
    temperature, shift, _ = min(
        losses, key=lambda row: (row[2], row), default=(1.0, 0, None)
    )
    intercepts = [model.intercepts[0] + shift, *model.intercepts[1:]]
    return replace(model, intercepts=intercepts, temperature=temperature)


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    doc_id: str = "doc_id",
    text: str = "text",
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per paragraph with its document id, zero-based ``paragraph`` index and classification.

    ``predicted`` is the most probable family (the first on a tie), with its ``probability``.
    ``similarity`` is the highest n-gram containment of one of that family's notices in the paragraph,
    or of one of its names in a licence grant. ``family`` is the prediction if both meet their
    thresholds, and ``unknown`` otherwise. When a grant lists several licences, each is also classified
    separately and, if confirmed, gets an extra row with ``option`` numbered from 1.

    A null or empty text yields one unknown paragraph, and texts are never truncated. Duplicate rows
    are preserved, ids may be null, empty input returns no rows, and other columns are ignored.
    """
    grants = regexp_extract_all("text", lit(_GRANTED_LICENCE_PATTERN))
    multi_licence_grants = F.filter(
        transform(grants, lambda grant: split(grant, r"(?i)\s(?:or|and)\s")),
        lambda names: size(names) > 1,
    )
    options = transform(
        flatten(multi_licence_grants), lambda name: concat(lit("Licensed under "), name)
    )
    candidates = posexplode(concat(array("text"), options)).alias("option", "text")
    scored = _with_logits(
        _split_paragraphs(docs, doc_id, text).select("id", "paragraph", candidates),
        model,
    )
    max_logit = array_max("logits")
    softmax_denominator = aggregate(
        "logits",
        lit(0.0),
        lambda acc, x: acc + exp((x - max_logit) / model.temperature),
    )
    predicted = get(
        _nested_literal(model.families, "array<string>"),
        array_position("logits", max_logit) - 1,
    )
    matcher = try_element_at(
        _nested_literal(model.templates, "map<string, array<array<array<string>>>>"),
        "predicted",
    )

    def max_containment(template_ngrams: Column, text_ngrams: Column) -> Column:
        return array_max(
            transform(
                template_ngrams,
                lambda ngrams: size(array_intersect(ngrams, text_ngrams))
                / size(ngrams),
            )
        )

    similarity = greatest(
        max_containment(matcher[0], _distinct_ngrams("granted")),
        max_containment(matcher[1], col("known")),
    )
    is_confirmed = (col("probability") >= min_probability) & (
        col("similarity") >= min_similarity
    )
    return (
        scored.withColumns(
            {"predicted": predicted, "probability": 1 / softmax_denominator}
        )
        .withColumn(
            "granted", when(col("predicted") != UNKNOWN, array_join(grants, " "))
        )
        .withColumn("similarity", similarity)
        .withColumn("family", when(is_confirmed, col("predicted")).otherwise(UNKNOWN))
        .filter(f"option = 0 OR family != '{UNKNOWN}'")
        .select(
            col("id").alias(doc_id),
            "paragraph",
            "option",
            "family",
            "predicted",
            "probability",
            "similarity",
        )
    )


def licence_report(paragraphs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Aggregate ``classify_paragraphs`` output to one row per id. Null ids form a single group.

    ``licence`` is the family with the most evidence (probability times similarity, summed over its
    confirmed notices), or ``unknown`` if none is confirmed. Ties go to the family that appears first.
    The paragraph index and scores come from its most probable notice. ``families`` is a comma-separated
    list of all confirmed families, and ``n_unconfirmed`` counts paragraphs with an unconfirmed prediction.
    """
    is_confirmed = col("family") != UNKNOWN
    is_paragraph = col("option") == 0
    count_conditions = {
        "n_paragraphs": is_paragraph,
        "n_notices": is_paragraph & is_confirmed,
        "n_unconfirmed": is_paragraph & ~is_confirmed & (col("predicted") != UNKNOWN),
    }
    notice = struct("family", "paragraph", "probability", "similarity")
    by_family = paragraphs.groupBy(quoted_col(doc_id), "family").agg(
        max_by(notice, struct("probability", -col("paragraph"), "similarity")).alias(
            "notice"
        ),
        F.sum((col("probability") * col("similarity")).cast("decimal(18, 9)")).alias(
            "evidence"
        ),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    rank_key = when(
        is_confirmed, struct("evidence", -col("notice.paragraph"), "family")
    )
    summary = by_family.groupBy(quoted_col(doc_id)).agg(
        max_by("notice", rank_key).alias("best"),
        sort_array(collect_list(when(is_confirmed, col("family")))).alias("families"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
    return summary.select(
        quoted_col(doc_id),
        coalesce("best.family", lit(UNKNOWN)).alias("licence"),
        array_join("families", ",").alias("families"),
        *(f"best.{name}" for name in ("paragraph", "probability", "similarity")),
        *count_conditions,
    )
