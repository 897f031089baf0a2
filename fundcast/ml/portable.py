"""Convert a fitted model to built-in Spark ML stages that can be loaded without this library."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fundcast.functions import text, vectors
from fundcast.ml.classifier import classifier_stage, feature_stage
from fundcast.ml.features import CampaignFeaturesModel
from fundcast.operators.categories import KINDS
from fundcast.operators.terms import build_count_vectorizer
from fundcast.schemas import NUMERIC_FEATURES


def to_builtin_pipeline(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Return a built-in pipeline that skips the same prepared rows and gives equal probabilities.

    ``StringIndexerModel`` keeps its labels in memory, as the classifier does their weights. Labels
    are hashed, so the model's size depends on the number of weights and not on label length.
    """
    feature_model = feature_stage(model)
    stages, input_cols = [], list(NUMERIC_FEATURES)
    if feature_model.getTerms():
        stages = _build_text_stages(spark, feature_model)
        input_cols = ["tfidf", *input_cols]

    digests_df = feature_model.labels.table().select(
        "label_index", "column_name", F.sha2("label", 256)
    )
    sorted_rows = sorted(digests_df.collect())
    for column, kind in KINDS.items():
        stages += _build_category_stages(
            spark, column, [row[2] for row in sorted_rows if row[1] == column]
        )
        if feature_model.labels.width(column):
            input_cols.append(f"{kind}_vector")

    assembler = VectorAssembler(
        inputCols=input_cols, outputCol=feature_model.getFeaturesCol()
    )
    return PipelineModel([*stages, assembler, classifier_stage(model)])


def _build_text_stages(
    spark: SparkSession, feature_model: CampaignFeaturesModel
) -> list[Transformer]:
    """Build the stages that transform ``text`` into ``tfidf``.

    No stop word removal is needed because the vocabulary already excludes them.
    """
    idf = Vectors.dense(feature_model.getIdf())
    return [
        RegexTokenizer(
            inputCol="text", outputCol="tokens", pattern=text.TOKEN_PATTERN, gaps=False
        ),
        build_count_vectorizer(spark, feature_model.getTerms())
        .setInputCol("tokens")
        .setOutputCol("term_counts"),
        ElementwiseProduct(scalingVec=idf, inputCol="term_counts", outputCol="tfidf"),
    ]


def _build_category_stages(
    spark: SparkSession, column: str, digests: list[str]
) -> list[Transformer]:
    """Build the stages that add ``<kind>_index`` and, given multiple labels, ``<kind>_vector``."""
    digest_col, index_col, vector_col = (
        f"{KINDS[column]}_{suffix}" for suffix in ("digest", "index", "vector")
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, sha2({column}, 256) AS {digest_col} FROM __THIS__"
        ),
        StringIndexerModel.from_labels(digests, digest_col, index_col, "skip"),
    ]
    if len(digests) > 1:
        metadata_df = (
            spark.range(0)
            .toDF(index_col)
            .select(vectors.nominal(index_col, len(digests)))
        )
        stages.append(
            OneHotEncoder(inputCol=index_col, outputCol=vector_col).fit(metadata_df)
        )
    return stages
