"""Queries that expose the classifier's inputs: category encodings and assembled feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.vectors import nonzero_entries
from fundcast.ml.classifier import report_skipped
from fundcast.ml.diagnostics import slot_statistics
from fundcast.ml.features import CampaignFeatures
from fundcast.operators.categories import (
    LabelIndex,
    count_labels,
    one_hot_encode,
    index_labels_by_frequency,
)
from fundcast.operators.splits import hash_holdout
from fundcast.plans import sql
from fundcast.sources.catalog import load, load_corpus


def _labels_sql(source: str) -> str:
    return f"""
        SELECT column_name, label, (row_number() OVER (
                   PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
               count(*) AS n_rows
        FROM (SELECT unnest(['country2', 'currency2']) AS column_name,
                     unnest([country2, currency2]) AS label
              FROM {source} WHERE country2 IS NOT NULL)
        GROUP BY column_name, label"""


def _vectors_sql(fitted_on: str = "true") -> str:
    """Build the CTEs for feature ``slots``, ``encoded`` documents and their non-zero ``entries``."""
    return f"""{sql.documents(fitted_on=fitted_on)},
        known AS ({_labels_sql("(FROM documents WHERE fitted)")}),
        slots AS (
            SELECT (row_number() OVER (ORDER BY block, kind, place) - 1)::INT AS slot, kind, feature
            FROM (SELECT 0, 'term', term, term_index FROM vocabulary
                  UNION ALL SELECT 1, 'number', unnest({sql.NUMBER_NAMES}), unnest([0, 1, 2])
                  UNION ALL SELECT 2, column_name[:-2], label, label_index FROM known
                  QUALIFY label_index < max(label_index) OVER (PARTITION BY column_name)
            ) listed(block, kind, feature, place)),
        encoded AS (
            SELECT * FROM documents
            WHERE country2 IN (SELECT label FROM known WHERE column_name = 'country2')
              AND currency2 IN (SELECT label FROM known WHERE column_name = 'currency2')),
        entries AS (
            SELECT document, slot, value * coalesce(idf, 1) AS slot_value
            FROM {sql.FEATURE_VALUES} SEMI JOIN encoded USING (document)
            JOIN slots USING (kind, feature)
            LEFT JOIN (SELECT 'term' AS kind, term AS feature, idf FROM vocabulary)
                USING (kind, feature)
            WHERE slot_value <> 0)"""


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index countries and currencies by frequency, in the same order as the classifier's encoders."""
    return index_labels_by_frequency(
        count_labels(load(spark, data_dir, "campaigns_prepared"))
    )


CATEGORY_INDEXES_SQL = _labels_sql("campaigns_prepared")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each campaign's country and currency as indexes and one-hot vectors."""
    prepared = load(spark, data_dir, "campaigns_prepared")
    return one_hot_encode(
        prepared, LabelIndex.from_counts(count_labels(prepared))
    ).select(
        "project_id",
        "country_index",
        "currency_index",
        "country_vector",
        "currency_vector",
    )


ONE_HOT_CATEGORIES_SQL = f"""
    WITH coded AS (
        SELECT *, [(place = label_index)::DOUBLE FOR place IN range(width)] AS vector
        FROM (SELECT *, max(label_index) OVER (PARTITION BY column_name) AS width
              FROM ({CATEGORY_INDEXES_SQL})))
    SELECT project_id, country.label_index AS country_index, currency.label_index AS currency_index,
           country.vector AS country_vector, currency.vector AS currency_vector
    FROM campaigns_prepared
    JOIN coded country ON country.column_name = 'country2' AND country.label = country2
    JOIN coded currency ON currency.column_name = 'currency2' AND currency.label = currency2"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each campaign's sparse vector of TF-IDF, numeric and one-hot features."""
    prepared, stop_words = load_corpus(spark, data_dir)
    feature_model = CampaignFeatures(stopWords=stop_words).fit(prepared)
    return (
        feature_model.transform(prepared)
        .withColumn("entries", nonzero_entries(F.col("features")))
        .select(
            "project_id",
            "final_status",
            F.lit(feature_model.n_slots()).alias("n_slots"),
            F.col("entries.slot").alias("slots"),
            F.col("entries.value").alias("slot_values"),
        )
    )


ASSEMBLE_FEATURES_SQL = f"""
    WITH {_vectors_sql()}
    SELECT project_id, final_status, (SELECT count(*) FROM slots)::INT AS n_slots,
           coalesce(slot_list, []) AS slots, coalesce(value_list, []) AS slot_values
    FROM encoded LEFT JOIN (
        SELECT document, list(slot ORDER BY slot) AS slot_list,
               list(slot_value ORDER BY slot) AS value_list
        FROM entries GROUP BY document) USING (document)"""


def featurize_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout set's non-zero features, fitting the pipeline on training rows only."""
    prepared, stop_words = load_corpus(spark, data_dir)
    train_df, test_df = hash_holdout(prepared)
    feature_model = CampaignFeatures(stopWords=stop_words).fit(train_df)
    report_skipped(feature_model, test_df)
    entries = F.inline(nonzero_entries(F.col("features"))).alias("slot", "slot_value")
    return feature_model.transform(test_df).select("project_id", entries)


FEATURIZE_HOLDOUT_SQL = f"""
    WITH {_vectors_sql(sql.IS_TRAINING)}
    SELECT project_id, slot, slot_value FROM encoded JOIN entries USING (document)
    WHERE NOT fitted"""


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's name and the mean and standard deviation used to standardize it."""
    prepared, stop_words = load_corpus(spark, data_dir)
    return slot_statistics(
        CampaignFeatures(stopWords=stop_words).fit(prepared), prepared
    )


FEATURE_SCALING_STATS_SQL = f"""
    WITH {_vectors_sql()},
    sums AS (
        SELECT slot, kind, feature, count(slot_value) AS n_nonzero,
               (SELECT count(*) FROM encoded) AS n, coalesce(fsum(slot_value), 0) AS plain,
               coalesce(fsum(slot_value ** 2), 0) AS squared
        FROM slots LEFT JOIN entries USING (slot) GROUP BY slot, kind, feature)
    SELECT slot, kind, feature, n_nonzero, plain / greatest(n, 1) AS mean_value,
           sqrt(greatest(squared - plain * mean_value, 0) / greatest(n - 1, 1)) AS stddev_value
    FROM sums"""
