"""Table names derived from topic names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def default_table_name(topic: Column | str) -> Column:
    """Return a topic's default target table name, replacing dots and dashes with `_`."""
    return translate(topic, ".-", "__")


def fold_case(name: Column | str) -> Column:
    """Lowercase a name to match a case-insensitive catalog. Only ASCII letters are changed."""
    return translate(name, ascii_uppercase, ascii_lowercase)
