"""Column expressions for parsing image file names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from riskloom.spec import IMAGE_EXTENSIONS


def file_stem(col_name: str = "file_name") -> Column:
    """Return the file name before the last dot, or the whole name if there is no dot."""
    return regexp_replace(col_name, r"\.[^.]*\z", "")


def file_extension(col_name: str = "file_name") -> Column:
    """Return the text after the last dot, or an empty string if there is no dot."""
    return regexp_extract(col_name, r"\.([^.]*)\z", 1)


def extension_priority(
    col_name: str = "file_name", extensions: Sequence[str] = IMAGE_EXTENSIONS
) -> Column:
    """Return the one-based position of the file's extension in ``extensions``, or 0 if it is not listed."""
    return array_position(lit(list(extensions)), file_extension(col_name))


def parse_patient_id(col_name: str = "file_name") -> Column:
    """Parse the patient id from a file name of the form ``<canonical integer>.<image extension>``, else null."""
    stem = when(
        col(col_name).rlike(rf"\A(0|-?[1-9][0-9]*)\.({'|'.join(IMAGE_EXTENSIONS)})\z"),
        file_stem(col_name),
    )
    return stem.try_cast("bigint")
