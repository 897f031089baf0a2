"""Tests for the quality model trained on trusted and unlabelled texts, using synthetic junk."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundcast.llm.batches import group_sums
from fundcast.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    compute_text_statistics,
    score_quality,
)
from fundcast.llm.queries import quality_scores
from fundcast.llm.text_statistics import STATISTICS, text_statistics
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, check_and_collect, documents, generate_text

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: "buy now " * 40,
]


def is_junk(doc_id: int) -> bool:
    return doc_id % 10 < len(TEXT_CORRUPTIONS)


def generate_document_text(doc_id: int) -> str:
    text = generate_text(doc_id, 30 + doc_id % 90)
    return TEXT_CORRUPTIONS[doc_id % 10](text) if is_junk(doc_id) else text


@pytest.mark.parametrize("junk_is_good, prior", [(False, 0.7), (True, 0.3)])
def test_trusted_rows_define_positive_class(spark, junk_is_good, prior):
    corpus = documents(
        spark, [*((n, generate_document_text(n)) for n in range(800)), *EDGE_CASE_ROWS]
    )
    positive_ids = [n for n in range(1200) if is_junk(n) == junk_is_good]
    trusted = documents(
        spark, [(n, None) for n in (*positive_ids[:150], positive_ids[0], None, 5000)]
    )
    model = QualityModel.from_json(fit_quality_model(corpus, trusted).to_json())
    assert model.prior == pytest.approx(prior, abs=0.05)

    holdout = documents(
        spark, [(n, generate_document_text(n)) for n in range(1000, 1200)]
    )
    retained_ids = {
        n for (n,) in check_and_collect(drop_low_quality(holdout, model), "doc_id")
    }
    assert len(retained_ids ^ {n for n in positive_ids if n >= 1000}) <= 2

    scores = dict(
        check_and_collect(
            score_quality(documents(spark, EDGE_CASE_ROWS), model), "text", "score"
        )
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_scores_default_to_half_without_trusted_rows(spark):
    corpus = documents(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(corpus, documents(spark, [(None, None)]))
    assert check_and_collect(score_quality(corpus, model), "score") == [(0.5,)] * len(
        EDGE_CASE_ROWS
    )


def test_scoring_does_not_rescan_documents(spark, small_sample_dir):
    files = quality_scores(spark, small_sample_dir).inputFiles()
    assert files and not any("documents.parquet" in name for name in files)


@pytest.mark.parametrize(
    "rows",
    [[*((n, generate_document_text(n)) for n in range(100)), *EDGE_CASE_ROWS], []],
)
def test_precomputed_statistics_give_same_model_and_scores(spark, rows):
    corpus = documents(spark, rows)
    positive_ids = [n for n in range(50) if not is_junk(n)]
    trusted = documents(
        spark, [(n, None) for n in (*positive_ids, 901, 901, 902, None)]
    )
    model = fit_quality_model(corpus, trusted)
    statistics = compute_text_statistics(corpus)
    assert fit_quality_model(statistics, trusted, measured=True) == model
    scored = score_quality(statistics, model, measured=True).select("doc_id", "score")
    assert_same_rows(
        scored, check_and_collect(score_quality(corpus, model), "doc_id", "score")
    )


def test_text_statistics_are_independent_of_adjacent_rows():
    text = "Go go go!\n#1\n#1"
    actual = text_statistics(pa.array(["go", None, text, "#1"]))[2]
    expected = dict.fromkeys(STATISTICS, 0) | {
        **{
            "lower_case": 5 / 15,
            "upper_case": 1 / 15,
            "digits": 2 / 15,
            "spaces": 2 / 15,
        },
        **{
            "line_feeds": 2 / 15,
            "exclamations": 1 / 15,
            "symbols": 2 / 15,
            "short_words": 1,
        },
        **{
            "words_without_initial_letter": 2 / 5,
            "doubled_words": 1 / 5,
            "repeated_words": 1 / 5,
        },
        **{"repeated_lines": 1 / 3, "brevity": 6**-0.5},
    }
    assert dict(zip(STATISTICS, actual)) == pytest.approx(expected)


def reference_statistics(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = [
        rb"[a-z]",
        rb"[A-Z]",
        rb"[0-9]",
        rb"[ \t]",
        rb"\n",
        rb"[.,;:]",
        rb"[!?]",
    ]
    char_classes += [rb"[()<>\[\]{}]", rb"[#$%&*+/=@\\^_`|~]"]
    word_counts = [
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 15 for word in words),
        sum(word[:1].isascii() and not word[:1].isalpha() for word in words),
        sum(left == right for left, right in pairwise(words)),
    ]
    return [
        *(
            len(re.findall(pattern, data)) / max(len(data), 1)
            for pattern in char_classes
        ),
        *(count / max(len(words), 1) for count in word_counts),
        *(
            (len(items) - len(set(items))) / max(len(items), 1)
            for items in (words, trigrams, lines)
        ),
        1 / np.sqrt(1 + len(words)),
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\0aZ7.!(#é😀", "a ", "abcdefgh", "abcdefghi ", "x" * 16]
)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1)
)
def test_text_statistics_match_reference_implementation(texts):
    expected = np.array([reference_statistics(text) for text in texts], np.float32)
    assert np.array_equal(text_statistics(pa.array(texts, pa.string())), expected)


def test_text_statistics_do_not_sum_bytes_per_character_class(monkeypatch):
    input_sizes = []

    def group_sums_spy(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        input_sizes.append(len(values))
        return group_sums(values, offsets)

    monkeypatch.setattr("fundcast.llm.text_statistics.group_sums", group_sums_spy)
    text = generate_text("long", 1000)
    text_statistics(pa.array([text]))
    assert sum(input_sizes) < len(text)
