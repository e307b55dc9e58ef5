"""Column expressions for text normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, reflect, regexp_replace, trim, upper, when

from forecourt.schema import MISSING_MARKERS


def is_null_marker(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether the value exactly matches a null marker."""
    return expr(_null_marker_sql(column, markers))


def marker_to_null(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace null markers in the column with null."""
    return expr(f"if({_null_marker_sql(column, markers)}, NULL, `{column}`)")


def _null_marker_sql(column: str, markers: Sequence[str]) -> str:
    """Build the predicate in SQL, since ``isin`` makes several JVM calls per marker per column."""
    escaped = (marker.replace("\\", "\\\\").replace("'", "\\'") for marker in markers)
    literals = ", ".join(f"'{marker}'" for marker in escaped)
    return f"`{column}` IN ({literals})" if markers else "false"


def ascii_digits(text: Column) -> Column:
    """Strip all characters except 0-9. Nulls are preserved; text without digits becomes empty."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_text(text: Column) -> Column:
    """Uppercase, strip accents, and trim and collapse spaces so that variants of a name match."""
    # Spark has no function for Unicode decomposition, but ships ICU for its collations.
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    unaccented = regexp_replace(when(text.isNotNull(), decomposed), r"\p{Mn}+", "")
    return trim(regexp_replace(upper(unaccented), " +", " "))
