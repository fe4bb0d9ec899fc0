"""User profiles exported as JSON lines.

``parse_profile_lines`` parses a column of JSON text with a declared schema;
``read_profile_files`` reads JSON-lines files and infers the schema from the
data. Both keep unparsable lines visible in a ``bad_line`` column instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from marquee.functions.text import is_blank
from marquee.schemas import PROFILE

BAD_LINE = "bad_line"


def field_value(value: Column, kind: DataType) -> Column:
    """A JSON value as a column type, null where its JSON type doesn't fit; 30.0 counts as the integer 30."""
    found = F.schema_of_variant(value)
    if isinstance(kind, StructType):
        fields = [field_value(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind]
        return F.when(found.startswith("OBJECT"), F.struct(*fields))
    if isinstance(kind, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.when(found.startswith("ARRAY"), F.transform(items, lambda v: field_value(v, kind.elementType)))
    typed = F.try_variant_get(value, "$", kind.simpleString())
    if isinstance(kind, LongType):
        number = F.try_variant_get(value, "$", "double")
        return F.when(found.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (number == F.rint(number)), typed)
    return F.when(found == kind.simpleString().upper(), typed)


def parse_profile_lines(lines: DataFrame, schema: StructType = PROFILE,
                        line_col: str = "line", raw_col: str | None = None) -> DataFrame:
    """One row per non-blank line: the object's fields, or nulls and ``bad_line``.

    ``raw_col`` names a last column that holds every line as it was.

    A line must be one standard JSON object with nothing after it. The parser
    stops at the end of the first value, so the line is parsed as the only item
    of a list and as a field before another one: text after the object spoils
    one of them.
    """
    line = F.col(line_col)
    rows = lines.where(~is_blank(line)).select(
        line.alias("_line"), F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).alias("_list"),
        F.try_parse_json(F.concat(F.lit('{"value":'), line, F.lit(',"whole":true}'))).alias("_field"))
    whole = F.col("_list").isNotNull() & F.coalesce(F.try_variant_get("_field", "$.whole", "boolean"), F.lit(False))
    rows = rows.select("_line", F.when(whole, F.try_variant_get("_field", "$.value", "variant")).alias("_value"))
    valid = F.coalesce(F.schema_of_variant("_value").startswith("OBJECT"), F.lit(False))
    return rows.select(
        *[F.when(valid, field_value(F.try_variant_get("_value", f"$.{f.name}", "variant"), f.dataType)).alias(f.name)
          for f in schema.fields],
        F.when(~valid, F.col("_line")).alias(BAD_LINE), *([F.col("_line").alias(raw_col)] if raw_col else []))


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines profile files with the schema inferred from the data."""
    return (spark.read.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", BAD_LINE).json(path))
