"""Names derived from file names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def area_name_from_file(file_name: Column | str, suffix: str = ".geojson") -> Column:
    """File name without its suffix, underscores read as spaces.

    ``northmere_east.geojson`` names the area ``northmere east``. Case is kept.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stem = F.regexp_replace(c, "\\Q" + suffix + "\\E$", "")
    return F.translate(stem, "_", " ")


def file_name_of(path: Column | str) -> Column:
    """Last path element, percent-decoded (Spark reports file paths URL-encoded)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.url_decode(F.regexp_extract(c, "([^/]+)$", 1))


def normal_name(name: Column | str) -> Column:
    """Trimmed, lower-cased name; accents and apostrophes are kept."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, "^\\s+|\\s+$", ""))
