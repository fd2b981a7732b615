"""Sample corpus fixtures and Hypothesis settings."""

from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpora import read_rows

# Disable timing checks: Spark runs on the same machine, so per-example timings are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample: Path) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
