"""Helpers for inspecting scans and shuffles in a job's physical plans."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a session that avoids auto-broadcast joins. Only bounded summaries are broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    return session


def capture_plans(job: Callable, *args) -> tuple:
    """Run a job and return its result with the physical plans of the result and all written tables."""
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result = job(*args)
    with redirect_stdout(StringIO()) as plans:
        for df in [result, *(call.args[0]._df for call in write_spy.call_args_list)]:
            if isinstance(df, DataFrame):
                df.select("*").explain("formatted")
    return result, plans.getvalue()


def find_shuffles(plans: str, *columns: str) -> list[str]:
    """Return the partitioning of each shuffle whose input includes all the given columns."""
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plans)
    return [
        partitioning
        for inputs, partitioning in shuffles
        if {*columns} <= {*re.findall(r"(\w+)#", inputs)}
    ]
