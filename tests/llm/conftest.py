"""Fixtures that make small inputs exercise the large-corpus code paths."""

import pytest

from tagtide.llm import parcels, words


@pytest.fixture
def small_pieces(monkeypatch) -> None:
    """Lower the thresholds to force many chunks per task, intermediate bucket merges and heavy-hitter hashes."""
    monkeypatch.setattr(words, "PIECE_BYTES", 2000)
    monkeypatch.setattr(parcels, "_GATHER_BYTES", 2000)
    monkeypatch.setattr(parcels, "_SUMMARY_STEP", 4)
