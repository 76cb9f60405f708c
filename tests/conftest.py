"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` must name the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table sets (and, when present, the ``odd`` set with nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def table_sets() -> list[str]:
    """Table sets the comparison tests run over: the smallest scale and the odd set."""
    root = data_dir()
    return [str(root / name) for name in ("sf0.001", "odd") if (root / name).is_dir()]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from barsmith.session import local_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    return local_session("barsmith-tests", cores=8, checkpoint_dir=str(ckpt))
