"""Read connection profiles out of captured configuration files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line that opens a profile: a name, an equals sign and a brace.
_OPENING = r"[A-Za-z0-9_]+[ \t]*=[ \t]*\{"


def connection_profiles(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The profiles in each text: ``(path, profile, host, port, exec, timeout, listed, closed)``.

    A profile starts at a line ``name = {`` and ends at the next ``}``, before the next such line or at the text's end.
    Of profiles with the same name the last counts, and so does the last entry of each kind in it; a missing one is
    NULL, as is a number beyond 64 bits. ``listed``: the name is quoted on a line that begins with ``config_names``.
    ``closed``: the profile ended at a brace. Lines end with LF or CR LF. NULL and empty texts have no profiles.
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(r"(?m)(?d)^config_names[^\n]*"), F.lit(0)), "\n")
    pieces = files.select(path, names.alias("_names"), F.posexplode(F.split(text, rf"(?m)(?d)(?=^{_OPENING})")).alias("_at", "_piece"))
    opened = pieces.where(F.col("_piece").rlike(f"^{_OPENING}"))
    name, body = F.regexp_extract("_piece", "^[A-Za-z0-9_]+", 0), F.regexp_extract("_piece", r"\{([^}]*)", 1)

    def last(key: str, value: str) -> Column:
        return F.try_element_at(F.regexp_extract_all(body, F.lit(rf"'{key}'[ \t]*:[ \t]*{value}"), F.lit(1)), F.lit(-1))
    quoted, digits = r"'([^'\n]*)'", "([0-9]+)"
    profiles = opened.select(path, name.alias("profile"), F.struct(
        "_at", last("host", quoted).alias("host"), last("port", digits).try_cast("bigint").alias("port"),
        last("exec", quoted).alias("exec"), last("timeout", digits).try_cast("bigint").alias("timeout"),
        F.contains("_names", F.concat(F.lit("'"), name, F.lit("'"))).alias("listed"), F.contains("_piece", F.lit("}")).alias("closed")).alias("_found"))
    return profiles.groupBy(path, "profile").agg(F.max("_found").alias("_found")).select(path, "profile", "_found.*").drop("_at")
