"""Helpers that lower thresholds so small test tables exercise the large-table code paths."""

from __future__ import annotations

import pytest

from plantroom.lake import segmented
from plantroom.operators import skew


def patch_skewed_key_limit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat only the three most frequent keys as skewed."""
    monkeypatch.setattr(skew, "HEAVY_ROWS", 5)
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 3)


def patch_segment_size(monkeypatch: pytest.MonkeyPatch) -> None:
    """Limit each segment to roughly one 30-row file."""
    monkeypatch.setattr(segmented, "FILE_ROWS", 30)
    monkeypatch.setattr(segmented, "SEGMENT_BYTES", 2_000)
