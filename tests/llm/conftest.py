"""Shared corpus fixtures for the text operator tests."""

import os

import pytest

from tests.llm.support import Corpus


@pytest.fixture(scope="session")
def corpus():
    """A corpus of 1,000 synthetic documents, with labels and pages."""
    return Corpus(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
