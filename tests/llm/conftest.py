"""Python workers import the library from where the tests found it."""

import os

import pytest

import dockstat


@pytest.fixture(scope="session", autouse=True)
def workers_find_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.abspath(dockstat.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
