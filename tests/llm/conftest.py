import pytest

from statmill.llm import joins

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, sql_settings):
    """Run a test twice: with the default settings, and with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
        sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
