"""PII redaction: mask identifiers and the correlated terms that could be used to infer them.

Masking an address is of little use if a rare word next to it co-occurs with that address throughout
the corpus. Each detected identifier is therefore a protected entity c, with information content
-log p(c). The *disclosure* of a term t is its pointwise mutual information (PMI),
log(p(c, t) / (p(c) p(t))), divided by that content. Probabilities are fractions of all documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.columns import (
    TERM,
    bind,
    join_annotations,
    matches,
    pack_rows,
    row_key,
    unpack_rows,
)
from fundcast.llm.spans import (
    gaps_around,
    sorted_array_contains,
    find_spans,
    replace_spans,
)
from fundcast.llm.staging import Materializer, scratch_tables, stored

REVEALING_TERM = "term"

# Floating-point tolerance, so log rounding cannot push a disclosure at the threshold above it.
_ROUNDING = 1e-12

# A form is common if it accounts for at least 1 / MAX_COMMON_FORMS of the total form count. This
# bounds the number of common forms in any corpus, so their counts are safe to broadcast.
MAX_COMMON_FORMS = 2**17


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(value: Column) -> Column:
    return F.when(
        F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        value,
    )


def _valid_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    digits = _digits(value)
    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.length(digits).between(14, 19), F.when(checksum % 10 == 0, digits))


def _valid_phone(value: Column) -> Column:
    return F.when(F.length(_digits(value)).between(10, 15), _digits(value))


# Maps each identifier kind to a regex and a normaliser that returns null for invalid matches.
# The lookbehinds and possessive quantifiers do not affect the matches; they prevent quadratic
# backtracking and stack overflows on long runs.
IDENTIFIERS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.lower,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _valid_ip),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", _valid_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _valid_phone),
}


def first_letters(term: Column) -> Column:
    """Generalise a term by prefix, without a thesaurus: "kowalski" -> "kow*", "94107" -> "941*"."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """The disclosure threshold for redacting a term, and the generalisation that replaces it.

    A term co-occurs with an entity if it appears anywhere in a document that mentions the entity,
    outside the masked identifiers. Raw counts are used once the pair co-occurs in ``min_texts``
    distinct texts. Below that, co-occurrence may be due to chance, so the estimate is smoothed:
    each missing text is assumed to contain the term without the entity, and to have as many
    copies as the observed texts.
    """

    max_disclosure: float = 0.75
    min_texts: int = 2
    generalise: Callable[[Column], Column] = first_letters


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers, and the terms that reveal them.

    In a document that mentions an entity, each term whose disclosure of it exceeds the policy's
    threshold is generalised, or removed if its generalisation also exceeds the threshold. Matching
    is case-insensitive. Documents without an identifier are unchanged.

    Returns every row with the sanitised ``text`` and ``spans``: ``(kind, start, end, replacement)``
    structs with offsets into the original text, sorted by start and then in ``IDENTIFIERS`` order.
    Null text stays null and has no spans. Each row is redacted by its own text, regardless of id.
    Duplicate rows count towards the probabilities, but only once towards ``min_texts``. Long texts
    are not truncated. An existing ``spans`` column is overwritten, other columns are preserved,
    and empty input gives empty output.
    """
    with scratch_tables(documents.sparkSession) as keep:
        disclosive_forms = stored(_find_disclosive_forms(documents, policy, keep))

    text, forms = F.col("row.text"), F.col("forms")
    terms = F.when(forms.isNotNull(), _term_spans(text, forms, policy)).otherwise(
        F.array()
    )
    rows = pack_rows(documents, row_key())
    identifiers = _identifier_spans(text)

    # Only texts with an identifier can have disclosive forms, so the rest bypass the join.
    with_pii = join_annotations(rows.filter(F.size(identifiers) > 0), disclosive_forms)
    with_pii = with_pii.select(
        "row", F.sort_array(F.concat(identifiers, terms)).alias("found")
    )
    without_pii = rows.filter(F.size(identifiers) == 0).select(
        "row", F.array().alias("found")
    )
    rows = with_pii.unionByName(without_pii)
    fields = ("kind", "start", "end", "replacement")
    spans = F.transform(
        "found", lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    return unpack_rows(
        rows, {"text": replace_spans(text, F.col("found")), "spans": spans}
    )


def _span(kind: str, match: Column, form: Column, replacement: Column) -> Column:
    """Build a span struct. Its field order determines how spans are sorted."""
    return F.struct(
        match.start.alias("start"),
        F.lit([*IDENTIFIERS, REVEALING_TERM].index(kind)).alias("order"),
        match.end.alias("end"),
        F.lit(kind).alias("kind"),
        form.alias("form"),
        replacement.alias("replacement"),
    )


def _identifier_spans(text: Column) -> Column:
    def find_spans_of_kind(kind: str) -> Column:
        pattern, normalise = IDENTIFIERS[kind]
        mask = F.lit(f"[{kind.upper()}]")
        return F.transform(
            find_spans(pattern, text),
            lambda m: _span(kind, m, normalise(m.value), mask),
        )

    valid = F.filter(
        F.concat(*map(find_spans_of_kind, IDENTIFIERS)),
        lambda span: span.form.isNotNull(),
    )
    return F.when(text.rlike("[@0-9]"), F.sort_array(valid)).otherwise(F.array())


def _term_spans(
    text: Column, disclosive_forms: Column, policy: RedactionPolicy
) -> Column:
    def build_span(match: Column) -> Column:
        generalised = policy.generalise(F.lower(match.value))
        replacement = F.when(
            sorted_array_contains(generalised, disclosive_forms), "[REMOVED]"
        ).otherwise(generalised)
        return _span(REVEALING_TERM, match, F.lower(match.value), replacement)

    terms = F.filter(
        find_spans(TERM, text),
        lambda match: sorted_array_contains(F.lower(match.value), disclosive_forms),
    )
    return F.transform(terms, build_span)


def _term_forms(terms: Column, policy: RedactionPolicy) -> Column:
    """Return the deduplicated union of the terms and their generalisations."""
    return bind(
        F.array_distinct(terms),
        lambda unique: F.array_union(
            unique, F.transform(unique, lambda term: policy.generalise(term))
        ),
    )


def _contents(documents: DataFrame) -> DataFrame:
    """Return ``(key, entities, rest)``: each row's entity hashes and its text minus identifiers."""
    text, spans = F.col("text"), F.col("spans")
    with_spans = documents.select(
        row_key().alias("key"), text, _identifier_spans(text).alias("spans")
    )
    entities = F.array_distinct(
        F.transform(spans, lambda span: F.xxhash64(span.kind, span.form))
    )
    remaining_text = F.when(
        F.size(spans) > 0, F.array_join(gaps_around(text, spans), " ")
    ).otherwise(text)
    return with_spans.select(
        "key", entities.alias("entities"), remaining_text.alias("rest")
    )


def _filter_common_forms(form_counts: DataFrame) -> DataFrame:
    """Filter the counts to common forms, returning at most ``MAX_COMMON_FORMS`` rows."""
    total = form_counts.agg(F.sum("n_form")).first()[0] or 0
    return form_counts.filter(F.col("n_form") >= total / MAX_COMMON_FORMS)


def _find_entity_mentions(texts: DataFrame, keep: Materializer) -> DataFrame:
    """Return ``(content, entity, n_entity)``: the entities to score in each text.

    Entities mentioned in exactly the same texts have identical counts, so only one representative
    is kept. Otherwise a long address list would produce a cross product of addresses and terms.
    """
    mentions = texts.select("content", "copies", F.explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), F.bit_xor("content").alias("texts_hash")
    )
    entities = entities.groupBy("texts_hash", "n_entity").agg(
        F.min("entity").alias("entity")
    )
    return mentions.drop("copies").join(keep(entities.drop("texts_hash")), "entity")


def _find_disclosive_forms(
    documents: DataFrame, policy: RedactionPolicy, keep: Materializer
) -> DataFrame:
    """Return ``(key, forms)``: sorted forms over the disclosure threshold for a text's entities."""
    n_documents = documents.count()
    n_entity = F.col("n_entity")
    n_form = F.col("n_form")
    information_content = F.log(n_documents / n_entity)

    def exceeds_threshold(p_entity_given_form: Column) -> Column:
        pmi = information_content + F.log(p_entity_given_form)
        return pmi > policy.max_disclosure * information_content + _ROUNDING

    contents = _contents(documents)
    with_pii = keep(contents.filter(F.size("entities") > 0))

    def deduplicate_texts(column: str) -> DataFrame:
        by_content = with_pii.groupBy("key.content")
        return by_content.agg(
            F.count("*").alias("copies"), F.first(column).alias(column)
        )

    mentions = keep(_find_entity_mentions(keep(deduplicate_texts("entities")), keep))

    form = F.explode(_term_forms(matches(TERM, F.lower("rest")), policy)).alias("form")
    form_hash = F.xxhash64("form").alias("form_hash")
    form_counts = keep(
        contents.select(form).groupBy(form_hash).agg(F.count("*").alias("n_form"))
    )
    join_condition = F.xxhash64("form") == F.col("form_hash")

    # PMI is bounded by a form's own information content. A form below the threshold for a text's
    # most frequent entity is below it for all of them, so most forms are pruned before the shuffle.
    is_candidate = (
        F.log(n_documents / n_form) >= policy.max_disclosure * information_content
    )
    max_entity_counts = mentions.groupBy("content").agg(
        F.max("n_entity").alias("n_entity")
    )
    forms = (
        deduplicate_texts("rest")
        .join(max_entity_counts, "content")
        .select("content", "copies", "n_entity", form)
        .join(F.broadcast(_filter_common_forms(form_counts)), join_condition, "left")
        .filter(n_form.isNull() | is_candidate)
        .drop(*form_counts.columns)
    )
    forms = (
        forms.join(form_counts, join_condition)
        .filter(is_candidate)
        .drop("form_hash", "n_entity")
    )

    cooccurrences = keep(forms.join(mentions, "content").filter(is_candidate))
    pair_counts = cooccurrences.groupBy("entity", "n_entity", "form", "n_form").agg(
        F.sum("copies").alias("n_both"), F.count("*").alias("n_texts")
    )
    n_both = F.col("n_both")
    n_texts = F.col("n_texts")
    pseudocount = F.greatest(policy.min_texts - n_texts, F.lit(0)) * n_both / n_texts
    disclosive_pairs = keep(
        pair_counts.filter(exceeds_threshold(n_both / (n_form + pseudocount))).select(
            "entity", "form"
        )
    )

    per_text = cooccurrences.join(disclosive_pairs, ["entity", "form"]).groupBy(
        "content"
    )
    per_text = keep(per_text.agg(F.sort_array(F.collect_set("form")).alias("forms")))
    return (
        with_pii.select("key", "key.content")
        .distinct()
        .join(per_text, "content")
        .drop("content")
    )
