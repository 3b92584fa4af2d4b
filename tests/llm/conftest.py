import pytest

from turnout import settings
from turnout.llm import language_model, linking, positional_index


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session with thresholds low enough to exercise all splitting and salting paths."""
    session = spark.newSession()
    for key, value in {
        settings.BROADCAST_BYTES.key: 0,
        settings.HOT_KEY_ROWS.key: 10,
        linking.BLOCK_MEMBERS.key: 4,
        linking.BLOCK_BYTES.key: 8000,
        language_model.CACHED_WORDS.key: 0,
        positional_index.SEGMENT_BYTES.key: 2000,
        positional_index.BLOCK_PHRASES.key: 7,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        "spark.sql.shuffle.partitions": 3,
    }.items():
        session.conf.set(key, value)
    return session
