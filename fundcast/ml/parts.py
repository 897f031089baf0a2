"""Fit feature models on overlapping subsets, such as training folds, with one scan of the text.

Term and label counts are additive, so they are pre-aggregated once per group of rows (a "part").
The feature model for any combination of parts is then fitted from the sum of their counts.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.ml.features import CampaignFeatures, CampaignFeaturesModel
from fundcast.operators.categories import count_labels
from fundcast.operators.relational import count_rows
from fundcast.operators.terms import merge_statistics, compute_term_statistics
from fundcast.schemas import CATEGORY_FEATURES
from fundcast.settings import VOCAB_SIZE
from fundcast.sources.workspace import scratch_table


@dataclass(frozen=True)
class PartCounts:
    """Term statistics, label pair counts and total row counts, grouped by ``column``."""

    column: str
    stop_words: Collection[str]
    terms: DataFrame
    pairs: DataFrame
    sizes: Counter

    def n_rows(self, parts: Collection) -> int:
        return sum(self.sizes[part] for part in parts)

    def fit(
        self, parts: Collection, vocab_size: int = VOCAB_SIZE
    ) -> CampaignFeaturesModel:
        """Fit a feature model using only the counts for ``parts``."""
        is_selected = F.col(self.column).isin(list(parts))
        return CampaignFeatures(
            stopWords=self.stop_words, vocabSize=vocab_size
        ).fit_counts(
            terms=merge_statistics(self.terms.filter(is_selected)),
            labels=count_labels(self.pairs.filter(is_selected), weight=F.col("n_rows")),
            n_rows=F.lit(self.n_rows(parts)).cast("bigint"),
        )


@contextmanager
def counted_parts(
    prepared: DataFrame, column: str, stop_words: Collection[str]
) -> Iterator[PartCounts]:
    """Yield counts grouped by a low-cardinality ``column``, valid only in the ``with`` block."""
    with (
        scratch_table(
            compute_term_statistics(prepared, stop_words, by=[column])
        ) as term_stats_df,
        scratch_table(
            count_rows(prepared, column, *CATEGORY_FEATURES)
        ) as pair_counts_df,
    ):
        row_counts = Counter(
            dict(pair_counts_df.groupBy(column).sum("n_rows").collect())
        )
        yield PartCounts(column, stop_words, term_stats_df, pair_counts_df, row_counts)
