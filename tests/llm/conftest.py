"""Text dataset fixture for the corpus query tests."""

from __future__ import annotations

import pytest

from tests.support import get_test_data_folder


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(get_test_data_folder("sf0.01"))
