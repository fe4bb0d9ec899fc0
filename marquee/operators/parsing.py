"""Turn raw rating lines, catalogue lines and rating messages into typed rows.

Each input is classified once by a single projection; the valid rows and the
rejected rows (with a reason) are two filters over that projection, so every
input row lands in exactly one of them. The same functions serve batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    category_set, count_without_trailing_empty, field, is_blank, parse_long,
    parse_rating, split_trimmed,
)

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
BAD_ID = "bad_id"
MISSING = "missing"

RATING_FIELDS = ("user_id", "movie_id", "rating", "timestamp")

# The trimmed fields are computed once, in their own projection: the trimming
# lambda is not shared between expressions, so inlining it would split and
# trim the text again for every field read.
_FIELDS = "_fields"



def decoded_columns() -> list:
    """Output columns of a decoded message (over ``classify_messages``)."""
    return ["topic", "partition", "offset", F.col("timestamp").alias("arrival"),
            *[F.col(f"_{k}").alias(k) for k in RATING_FIELDS]]


def rejected_message_columns() -> list:
    """Output columns of a rejected message (over ``classify_messages``)."""
    return ["topic", "partition", "offset", F.col("timestamp").alias("arrival"), "key", "value", "reason"]


def rows_where(classified: DataFrame, condition: F.Column, columns: list) -> DataFrame:
    """Rows of ``classified`` meeting ``condition``, with ``columns``.

    Written as a generator over a zero- or one-element array rather than a
    filter, so that the optimizer cannot push the condition below the
    projection that parsed the fields and parse them a second time.
    """
    return classified.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def valid(classified: DataFrame, columns: list) -> DataFrame:
    return rows_where(classified, F.col("reason").isNull(), columns)


def rejected(classified: DataFrame, columns: list) -> DataFrame:
    return rows_where(classified, F.col("reason").isNotNull(), columns)


def _rating_values(fields):
    return {
        "user_id": parse_long(field(fields, 0)),
        "movie_id": parse_long(field(fields, 1)),
        "rating": parse_rating(field(fields, 2)),
        "timestamp": parse_long(field(fields, 3)),
    }


def _all_present(values: dict) -> F.Column:
    cond = F.lit(True)
    for value in values.values():
        cond = cond & value.isNotNull()
    return cond


def classify_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed rating fields and a ``reason`` (null when the line loads).

    A line loads when, split on '::' with fields trimmed and trailing empty
    fields removed, it has exactly four fields: three 64-bit decimal integers
    and a plain decimal rating.
    """
    split = lines.select("*", split_trimmed(F.col(line_col)).alias(_FIELDS))
    fields = F.col(_FIELDS)
    values = _rating_values(fields)
    reason = (F.when(count_without_trailing_empty(fields) != 4, F.lit(FIELD_COUNT))
              .when(~_all_present(values), F.lit(BAD_NUMBER)))
    return split.select(*lines.columns, *[v.alias(k) for k, v in values.items()],
                        reason.alias("reason"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid rating lines as (file, line_no, user_id, movie_id, rating, timestamp)."""
    return valid(classify_rating_lines(lines), ["file", "line_no", *RATING_FIELDS])


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines the loader skips, as (file, line_no, line, reason)."""
    return rejected(classify_rating_lines(lines), ["file", "line_no", "line", "reason"])


def classify_movie_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add movie_id, title, categories and a ``reason`` (null when the line loads).

    A line loads when, split on '::' with fields trimmed and trailing empty
    fields removed, it has exactly three fields and the first is a 64-bit
    decimal integer.
    """
    split = lines.select("*", split_trimmed(F.col(line_col)).alias(_FIELDS))
    fields = F.col(_FIELDS)
    movie_id = parse_long(field(fields, 0))
    reason = (F.when(count_without_trailing_empty(fields) != 3, F.lit(FIELD_COUNT))
              .when(movie_id.isNull(), F.lit(BAD_ID)))
    return split.select(*lines.columns, movie_id.alias("movie_id"), field(fields, 1).alias("title"),
                        category_set(field(fields, 2)).alias("categories"),
                        reason.alias("reason"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Valid catalogue lines as (file, line_no, movie_id, title, categories)."""
    return valid(classify_movie_lines(lines), ["file", "line_no", "movie_id", "title", "categories"])


def quarantine_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines the loader skips, as (file, line_no, line, reason)."""
    return rejected(classify_movie_lines(lines), ["file", "line_no", "line", "reason"])


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded rating fields and a ``reason`` (null when it decodes).

    A message decodes when its value, split on '::' with fields trimmed, has at
    least four fields whose first four are user id, movie id, rating and time.
    Further fields and the message key are ignored.
    """
    value = F.col("value")
    split = messages.select("*", split_trimmed(value).alias(_FIELDS))
    fields = F.col(_FIELDS)
    values = _rating_values(fields)
    reason = (F.when(is_blank(value), F.lit(MISSING))
              .when(F.size(fields) < 4, F.lit(FIELD_COUNT))
              .when(~_all_present(values), F.lit(BAD_NUMBER)))
    return split.select(*messages.columns, *[v.alias(f"_{k}") for k, v in values.items()],
                        reason.alias("reason"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decodable messages as typed ratings with their log position.

    Columns: topic, partition, offset, arrival (the log timestamp), user_id,
    movie_id, rating, timestamp (the time carried in the value, unit as sent).
    """
    return valid(classify_messages(messages), decoded_columns())


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with their position, raw key and value and reason."""
    return rejected(classify_messages(messages), rejected_message_columns())
