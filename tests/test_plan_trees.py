"""Plans that share steps, and scores that survive a failure of the cluster; rows are made up."""

import pytest
from scour.operators.clean import CleaningError, impute_constant


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(i, None if i % 4 == 0 else float(i), None if i % 10 == 1 else i % 3) for i in range(60)], "id long, x double, y int").persist()


@pytest.mark.parametrize("value,fits", [("true", True), (" False", True), ("0", False), ("yes", False), ("t", False)])
def test_only_boolean_words_fill_booleans(spark, value, fits):
    df = spark.createDataFrame([(None,), (True,)], "b boolean")
    if fits:
        assert None not in {r["b"] for r in impute_constant(df, "b", value, widen=False).collect()}
    else:
        with pytest.raises(CleaningError):
            impute_constant(df, "b", value, widen=False)


@pytest.fixture
def fixed_partitions(spark):
    """The session leaves kept tables in as many partitions as its shuffles have."""
    name = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)
