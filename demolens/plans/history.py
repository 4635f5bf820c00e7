"""Which label each user had from which month until when.

The history is stored by month. A month holds the labels that ended in it and those that hold after
it, so the next month is added from the last one alone. Months before that are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.dates import as_period, report_file_for_period, report_period
from demolens.plans.profile import merge_profile
from demolens.session import new_output_dir
from demolens.sources import tables
from demolens.sources.published import PublishedTable

SPAN = ("uid", "attribute", "label", "source", "valid_from", "valid_to")
SCHEMA = "uid long, attribute string, label string, source string, valid_from date, valid_to date, period date"


def history_table(spark: SparkSession, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out}/profile_history", SCHEMA)


def next_spans(held: DataFrame, labels: DataFrame, period) -> DataFrame:
    """The spans that end in a month and those that hold after it.

    ``held`` are the spans that held before, ``labels`` the month's own (``uid``, ``attribute``,
    ``label``, ``source``).  Another label or source ends a span; a user without a label keeps the
    last one."""
    month, keys = F.lit(as_period(period)), ["uid", "attribute"]
    old = held.select(*keys, F.struct("label", "source", "valid_from").alias("old"))
    new = labels.select(*keys, F.struct("label", "source").alias("new"))

    def span(of: str, valid_from, valid_to) -> F.Column:
        parts = {"label": F.col(f"{of}.label"), "source": F.col(f"{of}.source"), "valid_from": valid_from, "valid_to": valid_to}
        return F.struct(*[value.alias(name) for name, value in parts.items()])

    holds, since = F.lit(None).cast("date"), F.col("old.valid_from")
    changed = ~F.struct("old.label", "old.source").eqNullSafe(F.col("new"))
    spans = (
        F.when(F.col("old").isNull(), F.array(span("new", month, holds)))
        .when(F.col("new").isNotNull() & changed, F.array(span("old", since, month), span("new", month, holds)))
        .otherwise(F.array(span("old", since, holds)))
    )
    return old.join(new, keys, "full").select(*keys, F.explode(spans).alias("span")).select(*keys, "span.*")


def add_month(table: PublishedTable, labels: DataFrame, period) -> None:
    """Add a month's labels to a stored history, from what held at the end of the month before.

    Adding a month again replaces it; the months after it must then be added again too."""
    before = [month for month in table.months() if month < as_period(period)]
    held = table.read(before[-1] if before else period).where("valid_to is null")
    table.publish(next_spans(held if before else held.limit(0), labels, period), period)


def read_history(table: PublishedTable) -> DataFrame:
    """All spans: those that ended in any month, and those that hold after the last one."""
    months = table.months()
    holds = F.col("period") == F.lit(months[-1] if months else None).cast("date")
    return table.read().where(F.col("valid_to").isNotNull() | holds).select(*SPAN)


def profile_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, since=None) -> DataFrame:
    """Every user's published labels over all months: the published profile, then
    the profile of each later month that has a report.  ``valid_to`` is null for
    the label that still holds.

    ``out_dir`` keeps the history.  Months that it has already are not computed
    again, unless they are at or after ``since``, which a restated month needs."""
    table = history_table(spark, out_dir or new_output_dir(spark, data_dir))
    since = None if since is None else as_period(since)
    done = {month for month in table.months() if since is None or month < since}
    published = tables.published_profile(spark, data_dir)
    last = published.agg(F.max("period")).first()[0]
    if last is not None and as_period(last) not in done:
        first = published.withColumn("valid_from", F.col("period")).withColumn("valid_to", F.lit(None).cast("date"))
        table.publish(first, last)
    # One row per report, so a few dozen at most.
    files = tables.validator_lines(spark, data_dir).select("file_name").distinct()
    reports = files.withColumn("period", report_period("file_name")).where("period is not null").collect()
    for month in sorted(r.period for r in reports if r.file_name == report_file_for_period(r.period)):
        if (last is None or month > last) and month not in done:
            add_month(table, merge_profile(spark, data_dir, month), month)
    return read_history(table)
