"""Pieces of DuckDB SQL shared by the statements that the queries are tested against."""

from collections.abc import Sequence

from fundcast.schemas import NUMBER_COLUMNS


def number(column: str) -> str:
    blanks = r"[ \t\n\v\f\r]*"
    whole_part = (
        rf"regexp_extract({column}, '^{blanks}([+-]?[0-9]+)(\.[0-9]*)?{blanks}$', 1)"
    )
    return f"TRY_CAST({whole_part} AS INTEGER)"


def prepared(source: str, labelled: bool = True, extra: Sequence[str] = ()) -> str:
    seconds_open = f"({number('deadline')}::BIGINT - {number('launched_at')})::DOUBLE"
    seconds_in_draft = (
        f"({number('launched_at')}::BIGINT - {number('created_at')})::DOUBLE"
    )
    outcome = f"{number('final_status')} AS final_status," if labelled else ""
    condition = f"WHERE {number('final_status')} IN (0, 1)" if labelled else ""
    return f"""
        SELECT project_id, coalesce({number("goal")}, -1) AS goal, {outcome}
               {COUNTRY} AS country2, coalesce({CURRENCY}, 'unknown') AS currency2,
               coalesce({seconds_open} / 86400, -1) AS days_campaign,
               coalesce(floor({seconds_in_draft} / 3600 * 1000 + 0.5) / 1000, -1) AS hours_prep,
               coalesce(lower(name || ' ' || description || ' ' || keywords), 'unknown') AS text
               {"".join(f", {column}" for column in extra)}
        FROM {source} {condition}"""


def documents(source: str = "campaigns_prepared", fitted_on: str = "true") -> str:
    """The named subqueries ``documents``, ``counts`` per document and term, and ``vocabulary``."""
    return f"""
        documents AS MATERIALIZED (
            SELECT row_number() OVER () AS document, {fitted_on} AS fitted, * FROM {source}),
        counts AS (
            SELECT document, fitted, term, count(*) AS tf
            FROM (SELECT document, fitted, unnest({TOKENS}) AS term FROM documents)
            WHERE term NOT IN (SELECT lower(word) FROM stop_words) GROUP BY ALL),
        vocabulary AS (
            SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_index,
                   sum(tf)::BIGINT AS n_occurrences, count(*) AS doc_freq,
                   ln(((SELECT count(*) FROM documents WHERE fitted) + 1) / (count(*) + 1)) AS idf
            FROM counts WHERE fitted GROUP BY term QUALIFY term_index < 20000)"""


def scored(source: str) -> str:
    """Prepared rows with ``skipped``, ``probability`` and ``prediction`` by ``model_weights``."""
    return f"""(
        WITH {documents(source)},
        effects AS (
            SELECT *, value * weight * if(kind = 'term', idf, 1) AS effect
            FROM {FEATURE_VALUES} JOIN model_weights USING (kind, feature)),
        margins AS (
            SELECT document, coalesce(sum(effect) FILTER (kind = 'term'), 0) AS text_margin,
                   coalesce(sum(effect) FILTER (kind = 'number'), 0) AS number_margin,
                   sum(effect) FILTER (kind IN ('country', 'currency')) AS category_margin,
                   {INTERCEPT} AS intercept,
                   sum(effect ORDER BY kind, feature) + {INTERCEPT} AS margin
            FROM effects GROUP BY document)
        SELECT *, CASE WHEN NOT skipped THEN 1 / (1 + exp(-margin)) END AS probability,
               (probability > 0.3::DOUBLE)::INT AS prediction
        FROM (SELECT *, {SKIP_REASON} IS NOT NULL AS skipped FROM documents)
        LEFT JOIN margins USING (document))"""


def confusion_counts(predicted: str = "probability > 0.3::DOUBLE") -> str:
    return f"""
        count(*) FILTER (final_status = 0 AND NOT ({predicted})) AS tn,
        count(*) FILTER (final_status = 0 AND {predicted}) AS fp,
        count(*) FILTER (final_status = 1 AND NOT ({predicted})) AS fn,
        count(*) FILTER (final_status = 1 AND {predicted}) AS tp"""


def with_mid_rank(source: str, by: str = "true") -> str:
    """The rows with the mean rank of their probability in their group, which ``AUC`` needs."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY probability)
                  + (count(*) OVER (PARTITION BY {by}, probability) - 1) / 2 AS mid_rank
        FROM {source})"""


COUNTRY = "CASE WHEN country = 'False' THEN currency ELSE country END"
CURRENCY = "CASE WHEN length(currency) = 3 THEN currency END"
MISSING_TEXT = "(name IS NULL OR description IS NULL OR keywords IS NULL)"
TOKENS = "regexp_extract_all(lower(text), '[a-z0-9_]+')"
IS_TRAINING = "(('0x' || md5('1492:' || coalesce(project_id, ''))[:8])::BIGINT / 4294967296 < 0.9)"
SIDE = (
    f"CASE WHEN {IS_TRAINING} AND final_status IN (0, 1) THEN 'train' ELSE 'test' END"
)

TYPED = f"""(
    SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in NUMBER_COLUMNS)})
    FROM campaigns_raw)"""

LATEST_UPDATES = """(
    SELECT * FROM campaign_updates WHERE project_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id ORDER BY exported_at DESC, update_id DESC) = 1)"""

VALID_SCORES = """(
    SELECT *, (probability > 0.3::DOUBLE)::INT AS prediction FROM campaign_scores
    WHERE final_status IN (0, 1) AND probability BETWEEN 0 AND 1)"""

F1 = """
    ((tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)
     + (tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)) / nullif(tn + fp + fn + tp, 0)"""

AUC = """
    (avg(mid_rank) FILTER (final_status = 1) - (count(*) FILTER (final_status = 1) + 1) / 2)
    / nullif(count(*) FILTER (final_status = 0), 0)"""

NUMBER_NAMES = "['days_campaign', 'hours_prep', 'goal']"

# Every document's value for each kind and feature; for a term, its occurrences.
FEATURE_VALUES = f"""(
    SELECT document, 'term' AS kind, term AS feature, tf::DOUBLE AS value FROM counts
    UNION ALL SELECT document, 'number', unnest({NUMBER_NAMES}),
                     unnest([days_campaign, hours_prep, goal]) FROM documents
    UNION ALL SELECT document, 'country', country2, 1 FROM documents
    UNION ALL SELECT document, 'currency', currency2, 1 FROM documents)"""

INTERCEPT = (
    "(SELECT coalesce(sum(weight), 0) FROM model_weights WHERE kind = 'intercept')"
)

SKIP_REASON = """CASE
    WHEN country2 IS NULL THEN 'null_country'
    WHEN country2 NOT IN (SELECT feature FROM model_weights WHERE kind = 'country')
        THEN 'unseen_country'
    WHEN currency2 NOT IN (SELECT feature FROM model_weights WHERE kind = 'currency')
        THEN 'unseen_currency' END"""

PREPARED_PENDING = f"({prepared('campaigns_pending', labelled=False)})"
SCORED_PENDING = scored(PREPARED_PENDING)
