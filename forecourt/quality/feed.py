"""Data quality checks to run on raw feed lines before they are parsed or loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from forecourt.functions.dates import day_first_date
from forecourt.functions.numbers import is_decimal_comma
from forecourt.functions.text import is_null_marker
from forecourt.operators.observations import clean_feed_lines
from forecourt.operators.serving_form import limit_violation_conditions, within_limits
from forecourt.schema import KNOWN_COLUMNS, KNOWN_RAW_NAMES


def unparsed_values(feed: DataFrame) -> DataFrame:
    """Count the occurrences of each null marker, malformed price and malformed date."""
    column = col("column_name")
    text = col("field_text")
    is_malformed = ((column == "valor_de_venda") & ~is_decimal_comma(text)) | (
        (column == "data_da_coleta") & day_first_date(text).isNull()
    )
    return (
        feed.unpivot("received_at", list(KNOWN_RAW_NAMES), "column_name", "field_text")
        .filter(text.isNotNull() & (is_null_marker("field_text") | is_malformed))
        .groupBy(column, text)
        .agg(
            when(is_null_marker("field_text"), "marker")
            .otherwise("malformed")
            .alias("kind"),
            count("*").alias("n_lines"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def limit_violations(feed: DataFrame) -> DataFrame:
    """Return the raw text of each field in a clean line that exceeds the serving table's limits."""
    clean_to_raw_name = {column.clean: column.raw for column in KNOWN_COLUMNS}
    checks = [
        struct(
            lit(name).alias("column_name"),
            col("original")[clean_to_raw_name[name]].alias("field_text"),
            is_violation.alias("is_broken"),
        )
        for name, is_violation in limit_violation_conditions().items()
    ]
    return (
        clean_feed_lines(feed)
        .filter(~within_limits())
        .select("line_id", inline(array(checks)))
        .filter("is_broken")
        .drop("is_broken")
    )
