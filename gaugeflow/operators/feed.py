"""Raw rows per load, validation, normalisation and the stored tables.

A *load* is one ingest run, logged in ``load_runs`` with its dataset, requested
day range and load stamp. Loads are applied in load order: by stamp, then by
load id, so loads with tied stamps stay separate. A load's raw rows are its
rows in ``readings`` plus the records of its recorded pages; a load whose pages
never arrived whole contributes nothing, and rows of loads absent from the log
are ignored.

Each load replaces, within its dataset, every event day on which it has a valid
row. The stored table after a sequence of loads therefore holds, for each
(dataset, event day), exactly the valid rows of the last load that delivered a
valid row for that day. ``stored_good`` computes that table in one pass from
the inputs: a small per-day aggregate names each day's owner and is joined
back to the valid rows, so the large side is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import epoch_millis, event_day, event_time_text, parse_event_time, split_attributes
from gaugeflow.functions.rules import Rule, default_rules, first_failed_rule
from gaugeflow.operators.common import distinct_loads, load_key, small
from gaugeflow.schemas import BAD_COLUMNS, GOOD_COLUMNS, RAW
from gaugeflow.session import materialize
from gaugeflow.sources.pages import decode_responses, failed_load_ids, page_responses

RAW_COLUMNS = [f.name for f in RAW.fields]


def conform_raw(df: DataFrame) -> DataFrame:
    """Impose the raw schema on the five reading columns, keeping any others."""
    extra = [c for c in df.columns if c not in RAW_COLUMNS]
    return df.select(*extra, *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW.fields])


def classify_rows(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``bad_reason``: the first rule the row fails, else null."""
    return raw.withColumn("bad_reason", first_failed_rule(rules))


def classify_parsed(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Parse the event time once into ``eventtime``, then add ``bad_reason``.

    With the default rules the first rule tests the parsed column, so the date
    text is parsed once per row however many steps use it.
    """
    parsed = raw.withColumn("eventtime", parse_event_time("date"))
    return parsed.withColumn("bad_reason", first_failed_rule(rules or default_rules(F.col("eventtime"))))


def leave_out_dates(classified: DataFrame) -> DataFrame:
    """Drop the date text of valid rows before they are written: their event time says the same in less space."""
    needed = F.col("bad_reason").isNotNull() | F.col("eventtime").isNull()
    return classified.withColumn("date", F.when(needed, F.col("date")))


def put_back_dates(rows: DataFrame) -> DataFrame:
    """Give rows the date text back that ``leave_out_dates`` dropped."""
    return rows.withColumn("date", F.coalesce("date", event_time_text("eventtime")))


def normalize(df: DataFrame) -> DataFrame:
    """Add event time (unless already parsed), event day, epoch milliseconds and split flags."""
    if "eventtime" not in df.columns:
        df = df.withColumn("eventtime", parse_event_time("date"))
    return add_derived(df.withColumn("event_date", event_day("eventtime")))


def add_derived(df: DataFrame) -> DataFrame:
    """Add epoch milliseconds and split flags to rows with an event time."""
    return df.withColumn("date_epoch_ms", epoch_millis("eventtime")).withColumn("attributes_arr", split_attributes("attributes"))


def valid_rows(classified: DataFrame) -> DataFrame:
    """Rows no rule rejects, in normalised form."""
    return normalize(classified.where(F.col("bad_reason").isNull()).drop("bad_reason"))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rows some rule rejects, in raw form with their reason."""
    return classified.where(F.col("bad_reason").isNotNull())


def owners_of_days(valid: DataFrame, stamp: str = "ingestion_ts") -> DataFrame:
    """Per (dataset, event day): the last load, in the order of ``stamp``, with a valid row there."""
    return valid.groupBy("dataset", "event_date").agg(F.max(load_key(stamp)).alias("owner")).select(
        "dataset",
        "event_date",
        F.col("owner.load_id").alias("owner_load_id"),
        F.col("owner.ingestion_ts").alias("owner_ingestion_ts"),
    )


def keep_owned(valid: DataFrame, owners: DataFrame) -> DataFrame:
    """Valid rows of each day's owning load: the stored table after all loads."""
    return valid.join(
        owners.withColumnRenamed("owner_load_id", "load_id").drop("owner_ingestion_ts"),
        ["dataset", "event_date", "load_id"],
        "left_semi",
    )


# Dates in other spellings: a blank for the T, a one-digit hour, a fraction of zero, a Z.
DATE_SPELLINGS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{1,2}:[0-9]{2}:[0-9]{2})(?:\.0+)?Z?\z"


def respelled_date(date: Column) -> Column:
    """``date`` as yyyy-MM-ddTHH:mm:ss if it is only spelled differently; other text gives no date."""
    part = lambda i: F.regexp_extract(F.trim(date), DATE_SPELLINGS, i)
    return F.concat(part(1), F.lit("T"), F.lpad(part(2), 8, "0"))


def repaired_rows(rejected: DataFrame, owners: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rejected rows that are valid once their date is respelled, and belong in the stored table.

    A day takes back the rows of the load that owns it. A day without stored
    rows takes those of the last load that has any for it.
    """
    broken = rejected.where(F.col("bad_reason") == "eventtime not parseable").drop("bad_reason")
    valid = valid_rows(classify_parsed(broken.withColumn("date", respelled_date(F.col("date"))), rules))
    unowned = owners_of_days(valid).join(owners, ["dataset", "event_date"], "left_anti")
    return keep_owned(valid, owners.unionByName(unowned))


@dataclass
class Feed:
    """The raw feed of a set of loads, and the tables derived from it.

    ``readings`` holds raw rows per load; ``feed_pages`` (optional) holds the
    recorded page responses of paged loads; ``load_runs`` is the load log.
    """

    readings: DataFrame
    load_runs: DataFrame
    feed_pages: DataFrame | None = None
    rules: Sequence[Rule] | None = None

    @cached_property
    def loads(self) -> DataFrame:
        """One row per logged load, ready to broadcast after a size check."""
        return small(distinct_loads(self.load_runs))

    @cached_property
    def responses(self) -> DataFrame | None:
        """Each page's last response, parsed once and checkpointed for reuse."""
        if self.feed_pages is None:
            return None
        return page_responses(self.feed_pages).checkpoint(eager=True)

    @cached_property
    def failed_ids(self) -> list[int]:
        """Paged loads whose responses are not all complete 200 bodies.

        Resolved once into a list (bounded by the number of loads), so every
        plan that needs it filters by literal ids instead of re-deriving it.
        """
        return [] if self.responses is None else failed_load_ids(self.responses)

    @property
    def failed(self) -> DataFrame | None:
        if self.responses is None:
            return None
        spark = self.load_runs.sparkSession
        return spark.createDataFrame([(i,) for i in self.failed_ids], "load_id bigint")

    def delivered(self) -> DataFrame:
        """Raw rows of every load as delivered, before the load log is consulted."""
        rows = conform_raw(self.readings.select("load_id", "page_offset", *RAW_COLUMNS))
        if self.responses is not None:
            failed = self.failed_ids
            rows = rows.unionByName(conform_raw(decode_responses(self.responses, failed)))
            if failed:
                rows = rows.where(~F.col("load_id").isin(failed))
        return rows

    def raw(self) -> DataFrame:
        """Raw rows of logged, non-failed loads, with the load's dataset and stamp."""
        loads = self.loads.select("load_id", "dataset", "ingestion_ts")
        return self.delivered().join(loads, "load_id")

    @cached_property
    def _classified(self) -> DataFrame:
        """Every raw row classified, with its event day: computed once.

        The table is written once to the shared folder; every later step of the
        job (owners, stored rows, rejects, audits) reads it instead of parsing
        and validating the raw input again. Split flags and epochs are left to
        the steps that read them, as they cost more to store than to derive.
        """
        rows = leave_out_dates(classify_parsed(self.raw(), self.rules))
        return put_back_dates(materialize(rows.withColumn("event_date", event_day("eventtime")), "classified"))

    def classified(self) -> DataFrame:
        """Raw rows with ``bad_reason``; ``eventtime`` holds the parsed date (or null)."""
        return self._classified.drop("event_date")

    def valid(self) -> DataFrame:
        """Valid rows of every load, normalised, with load id, dataset and stamp."""
        return add_derived(self._classified.where(F.col("bad_reason").isNull()).drop("bad_reason"))

    def rejected(self) -> DataFrame:
        return rejected_rows(self.classified()).drop("eventtime")

    def owners(self) -> DataFrame:
        return owners_of_days(self.valid())

    def stored(self) -> DataFrame:
        """The stored good table after every load, with ``load_id`` kept."""
        return keep_owned(self.valid(), self.owners()).select(*GOOD_COLUMNS, "load_id")

    def repaired(self) -> DataFrame:
        """Quarantined rows to put back into the stored table, with ``load_id``."""
        return repaired_rows(self.rejected(), self.owners(), self.rules).select("load_id", *GOOD_COLUMNS)

    def stored_good(self) -> DataFrame:
        """The stored good table in its published column order."""
        return self.stored().select(*GOOD_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every rejected raw row of every load, with reason and load stamp."""
        return self.rejected().select(*BAD_COLUMNS)
