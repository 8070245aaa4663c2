"""The append-only feedback log: lenient parsing, reading and appending.

The log is JSON lines, one file per UTC day named ``YYYY-MM-DD.jsonl``, each
line an object ``{"ts", "userId", "movieId", "action"}``.  Lines that are cut
off, blank, arrays or bare strings are skipped rather than failing the job.
Parsing uses Spark's VARIANT type so the JSON type of every field is known:
a JSON string is kept as written, a number becomes its decimal text, and
anything else is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.genres import strip_ws
from reelspark.functions.time import parse_iso_utc
from reelspark.session import spread_for_cpu

DAY_FILE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.jsonl$"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
SUBMITTED = {"user_id": "userId", "movie_id": "movieId", "action": "action"}
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def day_of_file(file_name: str | Column) -> Column:
    """The date a file name ``YYYY-MM-DD.jsonl`` names; null for other names."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(
        f.rlike(DAY_FILE), F.try_to_date(F.substring(f, 1, 10), "yyyy-MM-dd")
    )


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Parsers made inside accept objects that repeat a key; the caller's setting is put back."""
    before = spark.conf.get(REPEATED_KEYS, "false")
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def parsed_rows(lines: DataFrame, keep: list[str], fields: dict[str, str], numbers: tuple[str, ...] = (), objects_only: bool = True) -> DataFrame:
    """One row per object line (or per line) with ``keep`` columns and text ``fields``.

    ``fields`` names the JSON key of each column.  A JSON string is kept as
    written; in the columns named in ``numbers`` a number becomes its decimal
    text; anything else is null.  An object may repeat a key, the last value
    counts.

    Spark's parser stops after the first value.  The line is therefore read as
    the first element of an array that goes on with a zero: text after the
    object, or a second object, breaks the array or moves the zero.

    Each step is a projection of its own, so that what the next one uses
    several times is computed once and in generated code.  Object rows come out
    of a generator, so no filter is pushed below the parse to evaluate it again.
    """
    text = strip_ws(F.col("line"))
    framed = F.when(text.startswith("{") & text.endswith("}"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    with _repeated_keys_allowed(lines.sparkSession):
        read = spread_for_cpu(lines.select(*dict.fromkeys([*keep, "line"]))).select(*keep, framed.alias("_framed"))
    alone = (F.try_variant_get("_framed", "$[1]", "int") == 0) & F.variant_get("_framed", "$[2]", "variant").isNull()
    objects = read.select(*keep, F.when(alone, F.variant_get("_framed", "$[0]", "variant")).alias("_object"))
    is_object = F.col("_object").isNotNull().alias("_is_object")
    values = objects.select(*keep, is_object, *[F.variant_get("_object", f"$.{key}", "variant").alias(c) for c, key in fields.items()])
    typed = values.select(*keep, "_is_object", *fields, *[F.schema_of_variant(c).alias(f"_type_{c}") for c in fields])

    def as_text(column: str) -> Column:
        kind = F.col(f"_type_{column}")
        kept = kind == "STRING"
        if column in numbers:
            kept = kept | kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
        return F.when(kept, F.variant_get(column, "$", "string")).alias(column)

    row = F.struct(*keep, *[as_text(c) for c in fields])
    return typed.select(F.inline(F.when(F.col("_is_object") | F.lit(not objects_only), F.array(row))))


def parse_feedback_log(lines: DataFrame) -> DataFrame:
    """Typed events from ``(file_name, line)`` rows; non-object lines skipped.

    Output: file_name, day (from the file name), ts (ISO UTC), user_id,
    movie_id, action.  Repeated lines give repeated rows.
    """
    fields = {"ts": "ts", "user_id": "userId", "movie_id": "movieId", "action": "action"}
    rows = parsed_rows(lines, ["file_name"], fields, numbers=("user_id", "movie_id", "action"))
    return rows.select("file_name", day_of_file("file_name").alias("day"), parse_iso_utc("ts").alias("ts"), "user_id", "movie_id", "action")


def classify_submissions(lines: DataFrame) -> DataFrame:
    """Object lines with ``accepted`` = userId, movieId and action are JSON strings.

    Output: file_name, line, user_id, movie_id, action, ts_text, accepted.
    """
    out = parsed_rows(lines, ["file_name", "line"], SUBMITTED | {"ts_text": "ts"})
    return out.withColumn("accepted", _acceptable())


def _acceptable() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("action").isNotNull()


def _iso(now: datetime) -> str:
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    return now.isoformat()


def append_feedback(submissions: DataFrame, log_dir: str, now: datetime) -> DataFrame:
    """Validate submitted feedback and append accepted events to the log.

    ``submissions`` has ``(file_name, line)`` rows of submitted JSON.  An
    object line is accepted when userId, movieId and action are JSON
    strings (any action text).  Accepted events are stamped with ``now``
    (UTC) and appended as JSON lines to ``log_dir/day=YYYY-MM-DD``; existing
    content is never overwritten.  Returns one row (accepted, rejected),
    counted while the events are written, so the lines are parsed once.
    """
    counts = Observation()
    classified = parsed_rows(submissions, [], SUBMITTED).withColumn("accepted", _acceptable()).observe(
        counts, F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    stamp = _iso(now)
    day = stamp[:10]
    accepted = classified.where("accepted").select(
        F.lit(stamp).alias("ts"),
        F.col("user_id").alias("userId"),
        F.col("movie_id").alias("movieId"),
        F.col("action"),
        F.lit(day).cast("date").alias("day"),
    )
    accepted.write.mode("append").partitionBy("day").json(log_dir)
    found = counts.get
    return submissions.sparkSession.createDataFrame([(found["accepted"], found["rejected"])], "accepted long, rejected long")


def read_feedback_dir(spark: SparkSession, log_dir: str) -> DataFrame:
    """``(file_name, line)`` rows of a feedback log folder.

    Reads either layout: raw daily files ``YYYY-MM-DD.jsonl`` (the file name
    comes from the file's metadata) or the day-partitioned folders written by
    ``append_feedback``, where each ``day=YYYY-MM-DD`` partition reads as the
    daily file ``YYYY-MM-DD.jsonl`` so that parsing and the trending window
    treat appended events like the original daily files.
    """
    raw = spark.read.option("basePath", log_dir).option("recursiveFileLookup", "false").text(log_dir)
    if "day" in raw.columns:
        name = F.concat(F.col("day").cast("string"), F.lit(".jsonl"))
    else:
        name = F.col("_metadata.file_name")
    return raw.select(name.alias("file_name"), F.col("value").alias("line"))
