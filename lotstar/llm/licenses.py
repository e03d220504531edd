"""Detect licence notices with a paragraph classifier, using only Spark SQL and Spark ML.

A multinomial logistic regression over word n-grams from licence texts labels each paragraph with a family or `unknown`.
Positive examples are templates augmented with word dropout and context paragraphs from the corpus. Those paragraphs and
hard negatives are the `unknown` examples. The temperature and the `unknown` class bias are calibrated on a holdout set.
A prediction is confirmed if the paragraph contains most of the bigrams in one of the predicted family's templates.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    exists,
    explode,
    expr,
    from_json,
    inline,
    lit,
    xxhash64,
)

from lotstar.llm import license_texts as texts
from lotstar.llm.documents import DOCUMENT_KEY, key_documents
from lotstar.llm.steps import materialize_step
from lotstar.operators.joins import lookup
from lotstar.operators.sizing import repartition_small_input
from lotstar.sources.scratch import scratch_scope

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *sorted({*texts.LICENSE_NAMES, *texts.PASSAGES}))

# A paragraph ends at a blank line or at a line that ends a sentence; other line breaks are treated as soft wraps.
_PARAGRAPH_BREAK = r"\\n(?:(?<=[.!?]\\n|[.!?]\\r\\n)|[ \\t\\r]*\\n)\\s*"
_WORDS = r"split(replace(lower(text), 'licenc', 'licens'), '[^\\p{L}\\p{N}]+')"
_PARAGRAPH_KEY = (*DOCUMENT_KEY, "paragraph")
_MAX_NGRAM_LENGTH = 3
_EXAMPLES_PER_FAMILY = 240
_WORD_DROPOUT_MODULUS = 12
_HOLDOUT_MODULUS = 5
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class LicenseModel:
    """Trained licence classifier.

    `weights` maps each `gram` to an array of coefficients in `CLASSES` order. The size of both DataFrames is bounded
    by the built-in texts.
    """

    weights: DataFrame
    intercepts: list[float]
    templates: DataFrame
    cue_words: list[str]
    temperature: float = 1.0
    unknown_bias: float = 0.0


def train_license_model(
    docs: DataFrame, max_background_docs: int = 1_000
) -> LicenseModel:
    """Train on the built-in texts and one paragraph from each of up to `max_background_docs` hash-sampled documents."""
    spark = docs.sparkSession
    templates = _build_labelled_texts(spark, _build_positive_examples()).selectExpr(
        "family", f"array_remove({_WORDS}, '') AS words"
    )
    ngrams = templates.selectExpr(
        f"explode({_ngrams_sql(1, _MAX_NGRAM_LENGTH)}) AS gram"
    ).collect()
    vocabulary = sorted(
        {ngram for (ngram,) in ngrams if " " in ngram or _is_cue(ngram)}
    )
    with scratch_scope():
        examples = materialize_step(_build_training_examples(docs, max_background_docs))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=2e-4, standardization=False, maxIter=40
        )
        lr_model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))
        coefficients = lr_model.coefficientMatrix.toArray().T.tolist()
        weights = _create_literal_df(
            spark, zip(vocabulary, coefficients), gram="string", weights="array<double>"
        )
        intercepts = lr_model.interceptVector.toArray().tolist()
        calibration = _calibrate(
            _with_margins(
                examples.filter("held_out"), ["example", "label"], weights, intercepts
            )
        )
    template_bigrams = templates.groupBy("family").agg(
        expr(f"collect_list({_ngrams_sql(2, 2)}) AS templates")
    )
    return LicenseModel(
        weights,
        intercepts,
        template_bigrams,
        [ngram for ngram in vocabulary if " " not in ngram],
        *calibration,
    )


def find_notices(
    docs: DataFrame, model: LicenseModel, min_overlap: float = 0.7
) -> DataFrame:
    """Find paragraphs classified as a licence family, counting each distinct text once per document id.

    Returns `doc_id`, `paragraph` (0-based), `family`, `probability` (calibrated), `overlap` (the largest fraction of a
    template's bigrams found in the paragraph) and `confirmed` (whether `overlap` is at least `min_overlap`).
    """
    paragraphs = _split_paragraphs(
        key_documents(repartition_small_input(docs))
    ).selectExpr(*_PARAGRAPH_KEY, f"explode(array({_WORDS})) AS words")
    # Skip scoring paragraphs that share only stop words and numbers with the licence texts; they count as unknown.
    candidates = paragraphs.filter(
        exists("words", lambda word: word.isin(model.cue_words))
    )
    candidates = candidates.selectExpr(
        *_PARAGRAPH_KEY, f"{_ngrams_sql(1, _MAX_NGRAM_LENGTH)} AS grams"
    )
    scored = _with_margins(candidates, _PARAGRAPH_KEY, model.weights, model.intercepts)
    scored = scored.withColumn(
        "chances", expr(_softmax_sql(f"{model.temperature}D", f"{model.unknown_bias}D"))
    )
    predicted_family = lit(list(CLASSES))[
        expr("int(array_position(chances, array_max(chances))) - 1")
    ]
    overlap_sql = "array_max(transform(templates, pairs -> size(array_intersect(pairs, known_grams)) / size(pairs)))"
    return (
        scored.withColumn("family", predicted_family)
        .join(broadcast(model.templates), "family")
        .selectExpr(
            "doc_id",
            "paragraph",
            "family",
            "array_max(chances) AS probability",
            f"{overlap_sql} AS overlap",
        )
        .withColumn("confirmed", col("overlap") >= min_overlap)
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_overlap: float = 0.7
) -> DataFrame:
    """Summarize the detected licences for each input row.

    Returns `doc_id`, the sorted confirmed `families`, the most probable `family` with its `probability`, and the counts
    of confirmed and unconfirmed notices.

    Texts are never truncated. Rows with no confirmed notice, including those with a null id or a null or empty text,
    get family `unknown` and a null probability. Ties are broken by family name. Rows with the same id get the same
    result. Other columns are ignored.
    """
    doc_summary = (
        find_notices(docs, model, min_overlap)
        .groupBy("doc_id")
        .agg(
            expr(
                "min(struct(-probability AS doubt, family)) FILTER (WHERE confirmed) AS best"
            ),
            expr(
                "sort_array(collect_set(family) FILTER (WHERE confirmed)) AS families"
            ),
            expr("count_if(confirmed) AS n_notices"),
            expr("count_if(NOT confirmed) AS n_unconfirmed"),
        )
    )
    return lookup(
        key_documents(docs).select("doc_id"),
        materialize_step(doc_summary),
        ["doc_id"],
        "left",
    ).selectExpr(
        "doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS family",
        "-best.doubt AS probability",
        "coalesce(families, array()) AS families",
        "coalesce(n_notices, 0) AS n_notices",
        "coalesce(n_unconfirmed, 0) AS n_unconfirmed",
    )


def _build_positive_examples() -> list[tuple[str, str]]:
    licenses = [
        (family, name)
        for family, names in texts.LICENSE_NAMES.items()
        for name in names
    ]
    notices = [
        (family, template.format(name))
        for family, name in licenses
        for template in texts.GRANT_TEMPLATES
    ]
    return notices + [
        (family, passage)
        for family, passages in texts.PASSAGES.items()
        for passage in passages
    ]


def _build_negative_examples() -> list[tuple[str, str]]:
    mentions = [
        template.format(name)
        for names in texts.LICENSE_NAMES.values()
        for name in names
        for template in texts.MENTION_TEMPLATES
    ]
    other_notices = [
        template.format(name)
        for name in texts.OTHER_LICENSE_NAMES
        for template in texts.GRANT_TEMPLATES
    ]
    return [
        (UNKNOWN, text)
        for text in (*mentions, *other_notices, *texts.HARD_NEGATIVES, "")
    ]


def _build_labelled_texts(
    spark: SparkSession, rows: list[tuple[str, str]]
) -> DataFrame:
    families, example_texts = zip(*rows)
    copy_counts = [
        max(4, _EXAMPLES_PER_FAMILY // families.count(family)) for family in families
    ]
    labels = [CLASSES.index(family) for family in families]
    column_types = {
        "family": "string",
        "label": "int",
        "text": "string",
        "copies": "long",
    }
    return _create_literal_df(
        spark, zip(families, labels, example_texts, copy_counts), **column_types
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from a JSON literal. Unlike `createDataFrame`, this does not start a Python worker."""
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in column_types.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))
    )


def _build_training_examples(docs: DataFrame, max_background_docs: int) -> DataFrame:
    """Build labelled n-gram examples from augmented built-in texts and background paragraphs.

    Word dropout applies to all but the first copy of a long text. Odd-numbered copies get a background paragraph
    prepended as context.
    """
    paragraph_sql = f"array_min(transform(split(text, '{_PARAGRAPH_BREAK}'), text -> struct(hash(text), text))).text"
    background = _sample_texts(docs, max_background_docs).selectExpr(
        f"{paragraph_sql} AS text"
    )
    background = materialize_step(
        background.selectExpr(
            "xxhash64(text) AS example", "0 AS label", f"{_WORDS} AS words"
        )
    )
    join_key_sql = f"pmod(example, {max(max_background_docs // 4, 1)}) AS slot"
    contexts = background.groupBy(expr(join_key_sql)).agg(
        F.min("words").alias("setting")
    )

    built_in = _build_labelled_texts(
        docs.sparkSession, _build_positive_examples() + _build_negative_examples()
    )
    oversampled = built_in.selectExpr(
        "label", f"{_WORDS} AS words", "explode(sequence(0, copies - 1)) AS copy"
    )
    oversampled = oversampled.withColumn(
        "example", xxhash64("words", "copy")
    ).selectExpr("*", join_key_sql)
    keep_word_sql = f"copy = 0 OR size(words) < 8 OR pmod(hash(example, i), {_WORD_DROPOUT_MODULUS}) > 0"
    dropout_sql = f"filter(words, (word, i) -> {keep_word_sql})"
    augmented_sql = f"concat(coalesce(if(copy % 2 = 1, setting, NULL), array()), {dropout_sql}) AS words"
    examples = (
        oversampled.join(contexts, "slot", "left")
        .selectExpr("example", "label", augmented_sql)
        .union(background.distinct())
    )
    columns = [
        f"{_ngrams_sql(1, _MAX_NGRAM_LENGTH)} AS grams",
        f"pmod(hash(example), {_HOLDOUT_MODULUS}) = 0 AS held_out",
    ]
    partition_id = expr(f"int(pmod(example, {_TRAINING_TASKS}))")
    partitioned = examples.repartitionById(
        _TRAINING_TASKS, partition_id
    ).sortWithinPartitions("example")
    return partitioned.selectExpr("example", "label", *columns)


def _sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` texts deterministically by hash, prefiltering to about `2 * size` to keep the sort small."""
    hashed = key_documents(docs).selectExpr("text", "xxhash64(doc_id, variant) AS draw")
    return materialize_step(
        hashed.filter(f"pmod(draw, {max(docs.count(), 1)}) < {2 * size}")
        .orderBy("draw")
        .limit(size)
    )


def _split_paragraphs(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *DOCUMENT_KEY,
        f"posexplode(split(text, '{_PARAGRAPH_BREAK}')) AS (paragraph, text)",
    )


def _ngrams_sql(min_n: int, max_n: int) -> str:
    """Return a SQL expression for the distinct n-grams of the `words` array column."""
    ngram_exprs = (
        "transform(words, (word, i) -> "
        + " || ' ' || ".join(f"get(words, i + {offset})" for offset in range(n))
        + ")"
        for n in range(min_n, max_n + 1)
    )
    return f"array_compact(array_distinct(concat({', '.join(ngram_exprs)})))"


def _is_cue(word: str) -> bool:
    return word not in texts.STOP_WORDS and not word.isdigit()


def _with_margins(
    rows: DataFrame, keys: Sequence[str], weights: DataFrame, intercepts: list[float]
) -> DataFrame:
    """Compute per-class `margins` for each key by sparse dot product, and collect its in-vocabulary `known_grams`.

    Each sum is computed as the mean weight times the distinct n-gram count, so duplicate rows count only once.
    """
    matched = rows.select(*keys, explode("grams").alias("gram")).join(
        broadcast(weights), "gram"
    )
    ngrams = collect_set("gram")
    margins = (
        avg(col("weights")[i]) * F.size(ngrams) + intercept
        for i, intercept in enumerate(intercepts)
    )
    return matched.groupBy(*keys).agg(
        array(*margins).alias("margins"), ngrams.alias("known_grams")
    )


def _softmax_sql(temperature: str, unknown_bias: str) -> str:
    """Return a SQL expression for the softmax of `margins`, with temperature scaling and the `unknown` class bias."""
    logit_sql = (
        f"(margin - array_max(margins)) / {temperature} + if(i = 0, {unknown_bias}, 0D)"
    )
    normalize_sql = "transform(odds, odd -> odd / aggregate(odds, 0D, (total, term) -> total + term))"
    return f"transform(array(transform(margins, (margin, i) -> exp({logit_sql}))), odds -> {normalize_sql})[0]"


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid search for the temperature and `unknown` class bias that minimize log loss."""
    grid = held_out.selectExpr(
        "label", "margins", "explode(array(0.5D, 0.7D, 1D, 1.4D, 2D)) AS temperature"
    )
    grid = grid.selectExpr(
        "*", "explode(transform(sequence(-4, 4), step -> step / 2D)) AS bias"
    )
    loss = expr(
        f"-sum(ln({_softmax_sql('temperature', 'bias')}[int(label)] + 1e-12)) AS loss"
    )
    return tuple(
        grid.groupBy("temperature", "bias")
        .agg(loss)
        .orderBy("loss", "temperature", "bias")
        .first()[:2]
    )
