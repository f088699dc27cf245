"""Helpers for inspecting the physical plan and shuffles of a job's output."""

from pyspark.sql import DataFrame


def get_plan_lines(df: DataFrame) -> list[str]:
    """Return the physical plan, one operator per line, with parents before their children."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    ).splitlines()


def find_shuffles(df: DataFrame) -> list[str]:
    return [line for line in get_plan_lines(df) if " Exchange " in line]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


class RecordingTable:
    """Fake table that returns ``stored`` on read and captures the last written DataFrame in ``written``."""

    def __init__(self, stored: DataFrame | None = None):
        self.stored, self.written = stored, None

    def read(self) -> DataFrame:
        return self.stored

    def append(self, df: DataFrame) -> None:
        self.written = df

    def replace_dates(self, df: DataFrame, dates) -> None:
        self.written = df.where(df["extract_date"].isin(dates))
