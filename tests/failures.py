"""Fault injection helper that simulates a job crashing at a given step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def killed_at(owner: object, method: str) -> Iterator[None]:
    """Patch ``method`` to raise an error and assert that the block fails with it."""
    with patch.object(owner, method, side_effect=RuntimeError("killed")):
        with pytest.raises(Exception, match="killed"):
            yield
