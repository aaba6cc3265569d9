"""Delimited-file sources.

``read_delimited`` reads one file, a list of files or directories, into string
columns. Each list entry is scanned on its own with the header it carries, and
the scans are unioned by column name, because one scan over files with
different headers would align their columns by position. The reader keeps
doubled-quote escapes and quoted line breaks, and turns the usual missing-value
tokens into null.

Files are read by many tasks, quoted line breaks or not: ``records`` puts the lines
of each record together. Row order is made explicit when asked for: ``order_col``
holds a struct (entry index, file path, record number) that sorts rows in list order
and then file order however the read was split.
"""

from __future__ import annotations

import csv as _csv
import io
import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.text import READ_NULL_TOKENS
from .records import Records

log = logging.getLogger(__name__)

_EXTRA = "__extra"

# Encoding names that exports use, mapped to the names Java accepts.
ENCODING_ALIASES = {"utf8": "utf-8", "utf-8": "utf-8", "latin1": "iso-8859-1", "latin-1": "iso-8859-1"}


def java_encoding(name: str) -> str:
    """Map a Python-style encoding name to one the JVM reader accepts."""
    return ENCODING_ALIASES.get(name.lower(), name)


def _reader(spark: SparkSession, sep: str, encoding: str, header: bool):
    return spark.read.options(
        sep=sep,
        encoding=java_encoding(encoding),
        header=header,
        quote='"',
        escape='"',
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _field_schema(count: int) -> StructType:
    """Fields by position, and one more that only a row with too many values fills."""
    return StructType([StructField(n, StringType(), True) for n in [*map(_field, range(count)), _EXTRA]])


def _field(position: int) -> str:
    return f"__field{position}"


def _split_header(line: str, sep: str) -> list[str]:
    return _named(next(_csv.reader(io.StringIO(line.removeprefix("\ufeff")), delimiter=sep)))


def _named(values: Sequence[str | None]) -> list[str]:
    """Header values as column names: exactly as written, but blank or repeated ones made up."""
    names: list[str] = []
    for i, value in enumerate(values):
        name = value or f"_c{i}"
        names.append(name if name not in names else f"{name}{i}")
    return names


def _parsed_records(
    spark: SparkSession, entries: Sequence[str], encodings: Sequence[str], sep: str, skip: Collection[int], multi_line: bool
) -> list[tuple[list[str], DataFrame]]:
    """Headers and the records under them, by position, with their entry, file and number.

    Entries with the same header and encoding are read in one go.
    """
    records = Records(spark, entries, skip, multi_line)
    headers = records.first()
    alike: dict[tuple, list[int]] = {}
    for i, (entry, encoding) in enumerate(zip(entries, map(java_encoding, encodings))):
        if i not in headers and skip:
            raise ValueError(f"{entry}: no header after the lines to skip")
        names = _split_header(headers[i].decode(encoding), sep) if i in headers else []
        alike.setdefault((encoding, *names), []).append(i)
    parts = []
    for (encoding, *names), own in alike.items():
        schema = ", ".join(f"`{n}` STRING" for n in _field_schema(len(names)).names)
        row = F.from_csv(F.decode("value", encoding), schema, {"sep": sep, "quote": '"', "escape": '"'})
        parts.append((names, records.read(own).where("number > 0").select(
            row.alias("row"), F.col("entry").alias("__entry"), F.col("path").alias("__path"), F.col("number").alias("__record")
        ).select("row.*", "__entry", "__path", "__record")))
    return parts


def _parsed_lines(spark: SparkSession, entries: Sequence[str], encodings: Sequence[str], sep: str) -> list[tuple[list[str], DataFrame]]:
    """As ``_parsed_records`` for files where every line is a record, by Spark's own reader; no numbers."""
    parts = []
    for i, (entry, encoding) in enumerate(zip(entries, encodings)):
        names = _named(_reader(spark, sep, encoding, header=False).csv(entry).first() or ())
        rows = _reader(spark, sep, encoding, header=True).schema(_field_schema(len(names))).csv(entry)
        parts.append((names, rows.select(
            "*", F.lit(i).alias("__entry"), F.col("_metadata.file_path").alias("__path"), F.lit(None).cast("long").alias("__record")
        )))
    return parts


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    encoding: str | Sequence[str] = "utf-8",
    dtype: Mapping[str, str] | None = None,
    multi_line: bool = True,
    skip_rows: int | Sequence[int] = 0,
    n_rows: int | None = None,
    file_col: str | None = None,
    record_col: str | None = None,
    order_col: str | None = None,
    null_tokens: Sequence[str] = READ_NULL_TOKENS,
) -> DataFrame:
    """Read delimited files with a header into string columns.

    Parameters follow the export recipes: ``sep``, ``encoding`` (``utf8`` and
    ``latin1`` are accepted; one name, or one per list entry), ``dtype`` (column -> Spark type for declared
    columns; everything else stays a string), ``skip_rows`` (lines before the
    header, per file; or a list of 0-based physical line numbers to drop),
    ``n_rows`` (data records kept per file). ``multi_line`` allows quoted line
    breaks; switched off, every line is a record, and one scan by Spark's own reader
    is enough unless rows are numbered or lines skipped. ``file_col``, ``record_col``
    and ``order_col`` name optional columns for the source file, the 1-based record
    number in its file and a sortable row-order struct. A missing path raises Spark's
    error, and so does a row with more values than the header; a shorter row ends in
    nulls. Columns are named and aligned exactly as the headers write them.
    """
    entries = [paths] if isinstance(paths, str) else list(paths or [])
    if not entries:
        raise ValueError("read_delimited: no source path given")
    encodings = [encoding] * len(entries) if isinstance(encoding, str) else list(encoding)
    if len(encodings) != len(entries):
        raise ValueError("read_delimited: one encoding per path expected")
    skip = range(skip_rows) if isinstance(skip_rows, int) else list(skip_rows)
    if multi_line or skip or record_col or order_col or n_rows is not None:
        parsed = _parsed_records(spark, entries, encodings, sep, skip, multi_line)
    else:
        parsed = _parsed_lines(spark, entries, encodings, sep)
    parts: list[tuple[list[str], DataFrame]] = []
    for names, tagged in parsed:
        wanted = F.lit(True) if n_rows is None else F.col("__record") <= F.lit(n_rows)
        # One condition, so that rows left out are never judged.
        too_long = F.raise_error(F.concat(F.lit(f"more than {len(names)} values in a row of "), "__path"))
        tagged = tagged.where(
            F.when(wanted & F.col(_EXTRA).isNotNull(), too_long.cast("boolean")).otherwise(wanted)
        )
        parts.append((names, tagged))

    # Columns align by exact name; positions stand for names until the end, since
    # Spark would take names that differ only in case for the same.
    all_names = list(dict.fromkeys(n for names, _ in parts for n in names))
    meta = ["__entry", "__path", "__record"]
    tokens = list(null_tokens)
    out = None
    for names, tagged in parts:
        columns = []
        for i, name in enumerate(all_names):
            value = F.col(_field(names.index(name))) if name in names else F.lit(None).cast("string")
            columns.append((F.when(~value.isin(*tokens), value) if tokens and name in names else value).alias(_field(i)))
        part = tagged.select(*columns, *meta)
        out = part if out is None else out.union(part)

    extra: list[Column] = []
    if file_col:
        extra.append(F.col("__path").alias(file_col))
    if record_col:
        extra.append(F.col("__record").alias(record_col))
    if order_col:
        extra.append(
            F.struct(
                F.col("__entry").alias("entry"),
                F.col("__path").alias("path"),
                F.col("__record").alias("record"),
            ).alias(order_col)
        )
    data = []
    for i, name in enumerate(all_names):
        value = F.col(_field(i))
        # try_cast: text that does not fit the declared type becomes null
        # instead of failing the job under ANSI mode.
        data.append((value.try_cast(dtype[name]) if name in (dtype or {}) else value).alias(name))
    return out.select(*data, *extra)


def dense_positions(df: DataFrame, file_col: str, record_col: str, order_col: str, target: str = "pos") -> DataFrame:
    """Add a dense 1-based position across all files, in list order then file order.

    Needs the columns ``read_delimited`` adds. Offsets come from a table with
    one row per file, so only that small table is ordered globally.
    """
    per_file = df.groupBy(
        F.col(f"{order_col}.entry").alias("__e"), F.col(file_col).alias("__f")
    ).agg(F.max(record_col).alias("__n"))
    earlier = Window.orderBy("__e", "__f").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("__off", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    joined = df.join(
        offsets.select("__e", "__f", "__off"),
        (F.col(f"{order_col}.entry") == F.col("__e")) & (F.col(file_col) == F.col("__f")),
    )
    return joined.withColumn(target, (F.col("__off") + F.col(record_col)).cast("long")).drop("__e", "__f", "__off")
