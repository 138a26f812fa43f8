import os

import pytest

from tickmend.llm import queries
from tickmend.llm.frames import MAX_BROADCAST_VALUES


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
    return queries.get_tokenizer_file()


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins and use tiny Arrow batches to exercise the code path for large tables."""
    conf = {
        MAX_BROADCAST_VALUES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for option, value in conf.items():
        spark.conf.set(option, value)
    yield
    for option in conf:
        spark.conf.unset(option)
