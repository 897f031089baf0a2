"""Tests that every named query and CLI command is documented."""

import re
from pathlib import Path

from fundcast.cli import COMMANDS
from fundcast.plans import get_named_queries

ROOT = Path(__file__).parents[1]


def extract_code_spans(doc_path: str) -> set[str]:
    return set(re.findall(r"`([\w-]+)`", (ROOT / doc_path).read_text(encoding="utf-8")))


def test_every_query_and_command_is_documented():
    assert set(get_named_queries()) <= extract_code_spans("docs/queries.md")
    assert set(COMMANDS) <= extract_code_spans("README.md")
