"""Fixtures that make small inputs exercise the same code paths as large ones."""

import pytest


@pytest.fixture(autouse=True)
def several_buckets(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr("orderlake.llm.parcels.SMALLEST_BUCKET_BYTES", 1)
