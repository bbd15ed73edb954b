import pytest

from planledger.llm.subsets import MAX_BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with size-based broadcasting disabled."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)
