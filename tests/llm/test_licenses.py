"""Tests for license scanning. The documents and their notices are synthetic."""

import pytest
from pyspark.sql import functions as F

from fundcast.llm.license_notices import NOTICES
from fundcast.llm.licenses import (
    MISS_PROBABILITY,
    ROWS_PER_BAND,
    bands_needed,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    replace_words,
    generate_text,
    shingles,
)


def collect_licenses(spark, texts: list[str], **options) -> list[list[tuple]]:
    result_df = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [
        list(map(tuple, matches))
        for _, matches in sorted(check_and_collect(result_df, "doc_id", "licenses"))
    ]


def test_identifies_license_of_every_notice(spark):
    texts = [
        f"{generate_text(n, n)}\n{text}\n{generate_text(-n, 20)}"
        for n, (_, text) in enumerate(NOTICES)
    ]
    for (name, _), matches in zip(NOTICES, collect_licenses(spark, texts)):
        assert [match[:2] for match in matches] == [(name, 1.0)]


def test_reports_code_point_offsets_in_long_text(spark):
    filler = f"😀 {generate_text('long', 40_000)} "
    text = f"ALL rights\nreserved! {filler}Released under the MIT-License. All rights reserved"
    [matches] = collect_licenses(spark, [text])
    assert [(name, text[start:end]) for name, _, start, end in matches] == [
        ("All-Rights-Reserved", "ALL rights\nreserved"),
        ("MIT", "Released under the MIT-License"),
        ("All-Rights-Reserved", "All rights reserved"),
    ]


def test_edited_notices_match_only_when_containment_meets_threshold(spark):
    sizes = (12, 17, 30, 64, 150, 400)
    templates = {
        f"L{size}": " ".join(f"w{size}x{n}" for n in range(size)) for size in sizes
    }
    texts, expected = [], []
    for size, (name, template) in zip(sizes, templates.items()):
        for trial in range(20):
            notice = replace_words(template, trial, trial * size // 150)
            template_shingles = shingles(template.split(), 3)
            containment = len(template_shingles & shingles(notice.split(), 3)) / len(
                template_shingles
            )
            texts.append(
                f"{generate_text(trial, 37 * trial)} {notice} {generate_text(size, 300)}"
            )
            expected.append([(name, containment)] if containment >= 0.8 else [])

    actual = collect_licenses(spark, texts, templates=templates.items())
    assert [[match[:2] for match in matches] for matches in actual] == expected
    assert 20 < expected.count([]) < 100


def test_edge_case_rows_have_no_matches_and_existing_column_is_overwritten(spark):
    input_df = documents(spark, EDGE_CASE_ROWS).withColumn("licenses", F.lit("old"))
    assert check_and_collect(scan_licenses(input_df), "licenses") == [([],)] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("jaccard", [0.1, 0.5, 0.99])
def test_band_count_satisfies_miss_probability_bound(jaccard):
    assert (1 - jaccard**ROWS_PER_BAND) ** bands_needed(jaccard) <= MISS_PROBABILITY


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [("short", "two words")])
