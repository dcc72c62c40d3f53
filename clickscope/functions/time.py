"""Time features derived from the ``hour`` text ``YYMMDDHH``.

An hour parses when it is 1 to 8 ASCII digits that, left-padded with zeros to
8 characters and read as ``yyMMddHH`` with year ``2000 + yy``, form a real
calendar date with an hour 00-23. Anything else (null, empty, spaces, letters,
9 or more characters, month 13, day 00, hour 24) gives a null time. The time
has no zone, so no daylight-saving shift can move it.

All features are plain Catalyst expressions, so they stay inside whole-stage
code generation and add no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hour text that may parse: 1 to 8 ASCII digits, nothing else.
HOUR_TEXT_PATTERN = r"\A[0-9]{1,8}\z"

# Day parts by hour of day: 0-5, 6-11, 12-17, 18-23, with their display labels.
DAY_PARTS = ("madrugada", "manana", "tarde", "noche")
DAY_PART_LABELS = {
    "madrugada": "Madrugada (00-05h)",
    "manana": "Mañana (06-11h)",
    "tarde": "Tarde (12-17h)",
    "noche": "Noche (18-23h)",
}

NUMERIC_TIME_FEATURES = ("event_day", "event_hour", "day_of_week", "is_weekend", "is_business_hour")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(hour: Column | str) -> Column:
    """Parsed event time (``timestamp_ntz``), null for malformed hour text."""
    h = _col(hour)
    padded = F.lpad(h, 8, "0")

    def part(pos: int) -> Column:
        return F.substring(padded, pos, 2).cast("int")

    ts = F.try_make_timestamp_ntz(
        years=part(1) + F.lit(2000),
        months=part(3),
        days=part(5),
        hours=part(7),
        mins=F.lit(0),
        secs=F.lit(0),
    )
    return F.when(h.rlike(HOUR_TEXT_PATTERN), ts)


def day_of_week(ts: Column, sunday_first: bool = False) -> Column:
    """Weekday, Monday = 0 .. Sunday = 6; or Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(ts) if sunday_first else F.weekday(ts)


def day_part(event_hour: Column) -> Column:
    """Part of the day of an hour 0-23; null for a null hour."""
    return (
        F.when(event_hour < 6, F.lit("madrugada"))
        .when(event_hour < 12, F.lit("manana"))
        .when(event_hour < 18, F.lit("tarde"))
        .when(event_hour < 24, F.lit("noche"))
    )


def day_part_label(bucket: Column) -> Column:
    """Display label of a day part."""
    expr = None
    for key, label in DAY_PART_LABELS.items():
        expr = (F.when if expr is None else expr.when)(bucket == key, F.lit(label))
    return expr


def time_feature_columns(hour: Column | str = "hour", sunday_first: bool = False, with_label: bool = False) -> dict[str, Column]:
    """Ordered mapping of derived column name to expression.

    ``event_ts``, ``event_day``, ``event_hour``, ``day_of_week`` and
    ``time_bucket`` are null without a valid time; the two flags are 0.
    """
    ts = event_timestamp(hour)
    hr = F.hour(ts)
    dow = F.weekday(ts)
    cols = {
        "event_ts": ts,
        "event_day": F.dayofmonth(ts),
        "event_hour": hr,
        "day_of_week": day_of_week(ts, sunday_first),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
        "is_business_hour": F.when(hr.between(8, 18), F.lit(1)).otherwise(F.lit(0)),
        "time_bucket": day_part(hr),
    }
    if with_label:
        cols["day_part_label"] = day_part_label(day_part(hr))
    return cols


def with_time_features(df: DataFrame, hour: str = "hour", sunday_first: bool = False, with_label: bool = False) -> DataFrame:
    """Adds the time features in one projection."""
    return df.withColumns(time_feature_columns(hour, sunday_first, with_label))


class TimeFeatures(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage adding the time features of an hour column.

    Saved and loaded with the rest of a ``PipelineModel``, so a scoring job
    derives exactly the features the model was trained on.
    """

    def __init__(self, inputCol: str = "hour"):
        super().__init__()
        self._set(inputCol=inputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_time_features(dataset, self.getInputCol())
