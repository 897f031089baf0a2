"""Sample rows and tables for tests. All values are synthetic, including the malformed ones."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundcast import schemas
from fundcast.sources.exports import HEADER

STOP_WORDS = ["the", "A", "don't"]
LAUNCH_TIMESTAMP = 1_600_000_000
SECONDS_PER_DAY = 86_400


def make_timestamp(hours: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def raw(**overrides) -> dict:
    """Build a valid raw campaign row, then apply ``overrides``."""
    defaults = {
        "project_id": "pj1",
        "name": "Solar Lamp",
        "description": "A lamp",
        "keywords": "solar-lamp",
        "goal": "5000.0",
        "disable_communication": "False",
        "country": "US",
        "currency": "USD",
        "deadline": str(LAUNCH_TIMESTAMP + 30 * SECONDS_PER_DAY),
        "state_changed_at": str(LAUNCH_TIMESTAMP + 30 * SECONDS_PER_DAY + 1),
        "created_at": str(LAUNCH_TIMESTAMP - SECONDS_PER_DAY),
        "launched_at": str(LAUNCH_TIMESTAMP),
        "backers_count": "12",
        "final_status": "1",
    }
    return defaults | overrides


def prepared(**overrides) -> dict:
    """Build the prepared row corresponding to ``raw()``, then apply ``overrides``."""
    defaults = {
        "project_id": "pj1",
        "goal": 5000,
        "final_status": 1,
        "country2": "US",
        "currency2": "USD",
        "days_campaign": 30.0,
        "hours_prep": 24.0,
        "text": "solar lamp a lamp solar-lamp",
    }
    return defaults | overrides


def update(update_id: int, hours: float, **overrides) -> dict:
    return {
        "update_id": update_id,
        "exported_at": make_timestamp(hours),
        **raw(**overrides),
    }


def score(
    score_id: int, probability: float | None, final_status: int | None, **overrides
) -> dict:
    metadata = {
        "model_id": 1,
        "project_id": f"pj{score_id}",
        "scored_at": make_timestamp(score_id),
    }
    eval_fields = {
        "country2": "US",
        "probability": probability,
        "final_status": final_status,
    }
    return {"score_id": score_id} | metadata | eval_fields | overrides


def weight(kind: str, feature: str, value: float, idf: float | None = None) -> dict:
    return {"kind": kind, "feature": feature, "idf": idf, "weight": value}


def line(**overrides) -> str:
    """Join the fields of ``raw`` into a CSV record without adding quotes."""
    return ",".join(raw(**overrides).values())


def export_lines(files: Mapping[int, Sequence[str]]) -> list[dict]:
    """Return one row per physical line, including headers, given each file's CSV records."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": text}
        for file_id, records in files.items()
        for line_no, text in enumerate(
            "\n".join([HEADER, *records]).split("\n"), start=1
        )
    ]


def table(spark: SparkSession, schema: StructType, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, schema: StructType, rows: Sequence[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_export(path: Path, records: Sequence[str], header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{record}\n" for record in [header, *records]), encoding="utf-8"
    )
    return str(path)


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Tables not provided are written empty."""
    for name, schema in schemas.TABLES.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


WEIGHTS = [
    weight("term", "solar", 0.2, idf=1.5),
    weight("term", "lamp", -0.1, idf=0.5),
    weight("term", "the", 9.0, idf=1.0),
    weight("term", "Lamp", 9.0, idf=1.0),
    weight("term", "two words", 9.0, idf=1.0),
    weight("term", "goal", 0.3, idf=2.0),
    weight("term", "unknown", 0.7),
    weight("number", "goal", -1e-4),
    weight("number", "days_campaign", -0.01),
    weight("number", "backers_count", 9.0),
    weight("country", "US", 0.25),
    weight("country", "GB", 0.0),
    weight("country", "", -0.5),
    weight("currency", "USD", 0.1),
    weight("currency", "unknown", 0.0),
    weight("intercept", "intercept", -0.4),
]

EDGE_CASE_RAW = [
    raw(),
    raw(),
    raw(goal="5000"),
    dict.fromkeys(schemas.RAW_COLUMNS),
    dict.fromkeys(schemas.RAW_COLUMNS, ""),
    {name: name for name in schemas.RAW_COLUMNS},
    raw(project_id=None, name=None, final_status=" +0.9\t"),
    raw(project_id=None, name="", final_status="01"),
    raw(project_id="", goal="1e+06", currency="💶💶💶", country="GB"),
    raw(project_id="PJ1", goal="-1", country="false", currency="usd"),
    raw(project_id="pj1 ", goal="2147483648", final_status="2"),
    raw(
        project_id="pj2",
        country="False",
        currency="US",
        deadline="USD",
        final_status="0",
    ),
    raw(project_id="pj3", country="False", currency=None, created_at="2020-01-01"),
    raw(project_id="pj4", country="False", currency="dollars", goal="-2147483648"),
    raw(
        project_id="pj5",
        deadline="2147483647",
        launched_at="-2147483648",
        goal="2147483647",
    ),
    raw(
        project_id="pj6",
        created_at=str(LAUNCH_TIMESTAMP + 9),
        name="CAFÉ ЛАМПА",
        country=None,
    ),
    raw(
        project_id="pj7",
        description="The goal " * 6000 + "solar",
        goal="٥٠",
        country="JP",
    ),
    raw(project_id="pj8", description="the GOAL, don't", country="", currency="US "),
]

EDGE_CASE_PREPARED = [
    prepared(),
    prepared(),
    prepared(final_status=0, text="another version"),
    prepared(
        project_id=None, country2=None, currency2="NOK", text="only without a country"
    ),
    prepared(project_id=None, final_status=0, text=""),
    prepared(project_id="", country2="", text="?! 灯 …"),
    prepared(
        project_id="pj2", country2="us", currency2="unknown", goal=-1, text="unknown"
    ),
    prepared(
        project_id="pj3", country2="US ", days_campaign=-1.0, text="The THE a don't"
    ),
    prepared(
        project_id="pj4", country2="Ｚ", hours_prep=-2.5, text="café_2\tco-op\nLAMP"
    ),
    prepared(
        project_id="pj5",
        country2="😀",
        goal=2**31 - 1,
        text="word " * 12_000 + "ending",
    ),
    *(
        prepared(
            project_id=f"pj{n // 2}",
            final_status=n % 3 % 2,
            goal=n % 4,
            text=f"x w{n % 7}",
        )
        for n in range(20, 80)
    ),
]

EDGE_CASE_UPDATES = [
    update(1, 1, goal="10"),
    update(2, 30, goal="20"),
    update(2, 30, goal="20"),
    update(3, 2, goal="30"),
    update(4, 5, project_id="pj2", final_status="2"),
    update(6, 24, project_id="pj3", name=None, goal="n/a", final_status="0"),
    update(5, 24, project_id="pj3"),
    update(7, 23.9999, project_id=None),
    update(8, 9000, project_id="", country="False", currency="US"),
    update(9, 3, project_id="new", final_status=None),
    update(10, -9000),
    update(11, 4, **dict.fromkeys(schemas.RAW_COLUMNS)),
]

EDGE_CASE_SCORES = [
    score(1, 0.3, 1),
    score(1, 0.3, 1),
    score(2, 0.30000000000000004, 0, country2=None),
    score(3, 0.0, 0, country2=None),
    score(4, 1.0, 1, country2=None),
    score(5, 0.07, 1, project_id=None, country2=""),
    score(6, 0.29, 0, project_id="pj1"),
    score(7, float("nan"), 1),
    score(8, None, 0),
    score(9, 1.5, 1),
    score(10, -0.1, 0),
    score(11, 0.6, 2),
    score(12, 0.6, None, project_id="new"),
    score(13, 0.5, 1, model_id=2, project_id="pj1", scored_at=make_timestamp(50)),
    score(14, 0.5, 0, model_id=2, project_id="pj1", scored_at=make_timestamp(50)),
    score(15, 0.5, 0, model_id=2, project_id="pj3"),
    score(16, 0.1, 0, model_id=3, project_id="pj3"),
    score(17, 0.9, 1, model_id=4),
    score(18, 0.8, 1, model_id=5),
    score(19, None, 1, model_id=6),
    score(20, 0.2, 1, model_id=99),
]

EDGE_CASE_FILES = {
    1: [
        line(),
        line(),
        "",
        line(description='"with, comma"', name='""', final_status="0"),
        line(description='"he said ""hi, you"" now"', backers_count="1"),
        line(description='"two\n\nparts, apart"'),
        HEADER,
        "pj9,short",
        line() + ",surplus,",
        line(name=" Café 灯 ", description="back\\slash " * 3000, final_status=""),
    ],
    2: [],
    -7: [line(project_id="#pj2", goal="$500"), ",,,"],
}

EDGE_CASE_TABLES = {
    "campaigns_raw": EDGE_CASE_RAW,
    "campaigns_pending": EDGE_CASE_RAW,
    "campaigns_prepared": EDGE_CASE_PREPARED,
    "campaign_updates": EDGE_CASE_UPDATES,
    "campaign_scores": EDGE_CASE_SCORES,
    "export_lines": export_lines(EDGE_CASE_FILES)[::-1],
    "model_runs": [
        {
            "model_id": model_id,
            "stage": stage,
            "reg_param": 1 / model_id,
            "vocab_size": 5000,
        }
        for model_id, stage in enumerate(
            ["live"] * 3 + ["candidate"] * 3 + ["Live"], start=1
        )
    ],
    "model_weights": WEIGHTS,
    "stop_words": [{"word": word} for word in STOP_WORDS],
}


def learnable(n_rows: int) -> list[dict]:
    """Generate prepared campaigns whose text, goal and duration correlate with the outcome."""
    rng = random.Random(7)
    noise_words = [f"w{i}" for i in range(25)] + ["the", "a"]
    markets = [("US", "USD")] * 12 + [("GB", "GBP")] * 4
    markets += [("DE", "EUR"), ("", "EUR"), (None, "NOK")]
    rows = []
    for i in range(n_rows):
        success = rng.random() < 0.4
        signal_words = (
            ["album", "film"] if success == (rng.random() < 0.8) else ["app", "truck"]
        )
        country, currency = rng.choice(markets)
        words = rng.choices(noise_words, k=rng.randrange(8)) + rng.choices(
            signal_words, k=2
        )
        rows.append(
            prepared(
                project_id=f"pj{i}",
                final_status=int(success),
                country2=country,
                currency2=currency,
                goal=int(rng.lognormvariate(8 - success / 2, 1)),
                days_campaign=rng.gauss(32 - 3 * success, 8),
                hours_prep=rng.choice([-1.0, rng.expovariate(0.01)]),
                text=" ".join(words),
            )
        )
    return rows
