"""Feature engineering as a single Spark ML stage: TF-IDF, numeric and one-hot features."""

from collections.abc import Collection

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions import vectors
from fundcast.operators.categories import KINDS, LabelIndex, count_labels
from fundcast.operators.relational import count_rows
from fundcast.operators.terms import (
    collect_vocabulary,
    compute_term_statistics,
    build_vocabulary_from_statistics,
    with_term_vector,
)
from fundcast.schemas import NUMERIC_FEATURES
from fundcast.session import run_concurrently
from fundcast.settings import VOCAB_SIZE
from fundcast.sources.tables import create_small_dataframe

FEATURE_GROUPS = ("text", "numbers", "categories")


def _param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _FeatureSettings(HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    vocabSize = _param("vocabSize", "most terms to keep", TypeConverters.toInt)
    stopWords = _param(
        "stopWords", "words that are never terms", TypeConverters.toListString
    )

    def getVocabSize(self) -> int:
        return self.getOrDefault(self.vocabSize)

    def getStopWords(self) -> list[str]:
        return self.getOrDefault(self.stopWords)


class CampaignFeatures(Estimator, _FeatureSettings):
    """Estimator that fits the vocabulary, IDF weights and category labels on prepared campaigns.

    Unlike Spark's ``CountVectorizer``, it breaks ties deterministically, so the same input always
    yields the same feature indices. Rows with a null country contribute to the term statistics
    but not to the label counts.
    """

    def __init__(self, *, stopWords: Collection[str] = (), vocabSize: int = VOCAB_SIZE):
        super().__init__()
        self._set(stopWords=list(stopWords), vocabSize=vocabSize)

    def fit_counts(
        self, terms: DataFrame, labels: DataFrame, n_rows: Column
    ) -> "CampaignFeaturesModel":
        """Fit from ``compute_term_statistics`` and ``count_labels`` output, avoiding a rescan."""
        vocabulary_df = build_vocabulary_from_statistics(
            terms, n_rows, self.getVocabSize()
        )
        vocabulary, label_index = run_concurrently(
            terms.sparkSession,
            lambda: collect_vocabulary(vocabulary_df).to_pydict(),
            lambda: LabelIndex.from_counts(labels),
        )
        model = self._copyValues(CampaignFeaturesModel(label_index))
        return model._set(terms=vocabulary["term"], idf=vocabulary["idf"])

    def _fit(self, dataset: DataFrame) -> "CampaignFeaturesModel":
        term_stats_df = compute_term_statistics(dataset, self.getStopWords())
        return self.fit_counts(
            term_stats_df, count_labels(dataset), count_rows(dataset).scalar()
        )


class CampaignFeaturesModel(Model, _FeatureSettings):
    """Model that adds a sparse feature vector to prepared campaigns.

    The vector contains, in order: the TF-IDF of each term; unscaled ``days_campaign``,
    ``hours_prep`` and ``goal``; the one-hot country; and the one-hot currency. Both encodings drop
    the least frequent label. Rows with a null or unseen country or currency are filtered out.
    """

    terms = _param("terms", "the vocabulary, most frequent first")
    idf = _param("idf", "the weight of each term")

    def __init__(self, labels: LabelIndex | None = None):
        super().__init__()
        self.labels = labels

    def getTerms(self) -> list[str]:
        return self.getOrDefault(self.terms)

    def getIdf(self) -> list[float]:
        return self.getOrDefault(self.idf)

    def truncated(self, vocab_size: int) -> "CampaignFeaturesModel":
        """Return a copy with the top ``vocab_size`` terms, equivalent to refitting at that size."""
        if vocab_size > self.getVocabSize():
            raise ValueError(f"only the first {self.getVocabSize()} terms are known")
        terms = self.getTerms()[:vocab_size]
        idf = self.getIdf()[:vocab_size]
        return self.copy()._set(vocabSize=vocab_size, terms=terms, idf=idf)

    def mask(
        self, groups: Collection[str] = FEATURE_GROUPS, vocab_size: int | None = None
    ) -> np.ndarray:
        """Return a 0/1 feature mask selecting ``groups``, with at most ``vocab_size`` top terms."""
        n_terms = len(self.getTerms())
        category_offset = n_terms + len(NUMERIC_FEATURES)
        group_slices = {
            "text": slice(n_terms if vocab_size is None else min(vocab_size, n_terms)),
            "numbers": slice(n_terms, category_offset),
            "categories": slice(category_offset, None),
        }
        mask = np.zeros(self.n_slots())
        for group in groups:
            mask[group_slices[group]] = 1.0
        return mask

    def n_slots(self) -> int:
        return (
            len(self.getTerms())
            + len(NUMERIC_FEATURES)
            + sum(self._label_widths().values())
        )

    def slots(self) -> DataFrame:
        """Return the ``kind`` and ``feature`` name for each vector index (``slot``)."""
        labels_df = self.labels.table()
        features = [("term", term) for term in self.getTerms()]
        features += [("number", column) for column in NUMERIC_FEATURES]
        slot_rows = [(slot, *feature) for slot, feature in enumerate(features)]
        slots_df = create_small_dataframe(
            labels_df.sparkSession, slot_rows, "slot int, kind string, feature string"
        )
        offset = len(slot_rows)
        index = F.col("label_index")
        for column, width in self._label_widths().items():
            encoded_df = labels_df.filter(
                (F.col("column_name") == column) & (index < width)
            )
            slots_df = slots_df.union(
                encoded_df.select(offset + index, F.lit(KINDS[column]), "label")
            )
            offset += width
        return slots_df

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, input_cols = self.labels.look_up(dataset), []
        if self.getTerms():
            df = with_term_vector(df, "_tfidf", self.getTerms(), self.getIdf())
            input_cols.append("_tfidf")
        input_cols.extend(NUMERIC_FEATURES)
        if widths := self._label_widths():
            cardinalities = {
                f"{KINDS[column]}_index": width + 1 for column, width in widths.items()
            }
            df = df.withColumns(
                {name: vectors.nominal(name, n) for name, n in cardinalities.items()}
            )
            one_hot_cols = [f"_{column}_vector" for column in widths]
            encoder = OneHotEncoder(
                inputCols=list(cardinalities), outputCols=one_hot_cols
            )
            df = encoder.fit(df).transform(df)
            input_cols.extend(one_hot_cols)

        output_col = self.getFeaturesCol()
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=output_col
        ).transform(df)
        return assembled_df.select(
            *dataset.columns, vectors.with_size_metadata(output_col, self.n_slots())
        )

    def _label_widths(self) -> dict[str, int]:
        """Return the one-hot vector size per categorical column, omitting zero-width columns."""
        return {
            column: width for column in KINDS if (width := self.labels.width(column))
        }


class _ModelWriter(DefaultParamsWriter):
    """Writer that saves labels as Parquet next to the params, as their cardinality is unbounded."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.labels.table().drop("label_index").write.parquet(f"{path}/labels")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> CampaignFeaturesModel:
        model = super().load(path)
        model.labels = LabelIndex.from_counts(
            self.sparkSession.read.parquet(f"{path}/labels")
        )
        return model
