"""Darwin Core archives of any layout, read by their own descriptor."""

from __future__ import annotations

from dataclasses import dataclass, field
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.frame import quoted
from .csv import java_encoding
from .records import Records

_TEXT_NS = "{http://rs.tdwg.org/dwc/text/}"
#: Column that links an extension's rows to the core's.
CORE_ID = "core_id"


@dataclass
class Archive:
    """The core's rows, and each extension's by the last word of its row type."""

    core: DataFrame
    extensions: dict[str, DataFrame] = field(default_factory=dict)


def _last_word(uri: str) -> str:
    return uri.rstrip("/#").replace("#", "/").rsplit("/", 1)[-1]


def _plain(text: str) -> str:
    """A separator as the descriptor spells it: tabs and line ends are written with a backslash."""
    return text.replace("\\t", "\t").replace("\\n", "\n").replace("\\r", "\r")


def _read_table(spark: SparkSession, folder: str, table: ElementTree.Element) -> DataFrame:
    files = [e.text.strip() for e in table.iter(_TEXT_NS + "location")]
    if not files:
        raise ValueError(f"{folder}: the descriptor names no file for {table.get('rowType')}")
    key = table.find(_TEXT_NS + "id")
    if key is None:
        key = table.find(_TEXT_NS + "coreid")
    fields = table.findall(_TEXT_NS + "field")
    places = [int(e.get("index")) for e in [*fields, *([] if key is None else [key])] if e.get("index") is not None]
    quote = table.get("fieldsEnclosedBy", '"')
    options = {"sep": _plain(table.get("fieldsTerminatedBy", ",")), "quote": quote, "escape": quote}
    schema = ", ".join(f"f{i} STRING" for i in range(max(places, default=0) + 1))

    header = range(int(table.get("ignoreHeaderLines") or 0))
    records = Records(spark, [f"{folder.rstrip('/')}/{name}" for name in files], header, quoted=quote == '"')
    text = F.decode("value", java_encoding(table.get("encoding", "UTF-8")))
    rows = records.read(range(len(files))).select(F.from_csv(text, schema, options).alias("row"))

    def value(element: ElementTree.Element):
        """The field's value; its default, if it has one, stands for absent and empty ones."""
        given = [F.col("row")[f"f{element.get('index')}"]] if element.get("index") is not None else []
        return F.coalesce(*given, F.lit(element.get("default", "")))

    columns = {_last_word(e.get("term")): value(e) for e in fields}
    if key is not None:
        columns[CORE_ID] = value(key)
    return rows.select(*(c.alias(name) for name, c in columns.items()))


def read_archive(spark: SparkSession, folder: str) -> Archive:
    """Read the archive in ``folder`` by its ``meta.xml``.

    Columns are named by the last word of their terms, whatever the files' headers say,
    and hold text; empty fields are ''. ``core_id`` is the core's key, and in an extension
    the key of the row it belongs to. Separators, quotes, header lines, encodings, the
    order of columns, tables in several files and constant fields are as the descriptor
    states. Quoted line breaks are read where the quote is ``"``; with another quote, or
    none, every line is a record. A missing descriptor or file raises Spark's error.
    """
    text = spark.read.text(f"{folder.rstrip('/')}/meta.xml", wholetext=True).first()[0]
    root = ElementTree.fromstring(text.encode("utf-8"))
    core = root.find(_TEXT_NS + "core")
    if core is None:
        raise ValueError(f"{folder}: the descriptor has no core")
    extensions = {_last_word(e.get("rowType")): _read_table(spark, folder, e) for e in root.findall(_TEXT_NS + "extension")}
    return Archive(_read_table(spark, folder, core), extensions)


def with_extension_counts(archive: Archive, extension: str, target: str) -> DataFrame:
    """The core's rows with the number of rows in ``extension`` that belong to each; 0 without any."""
    if extension not in archive.extensions:
        return archive.core.withColumn(target, F.lit(0).cast("long"))
    counts = archive.extensions[extension].groupBy(F.col(CORE_ID).alias("__id")).agg(F.count("*").alias("__n"))
    joined = archive.core.join(counts, F.col(quoted(CORE_ID)) == F.col("__id"), "left")
    return joined.withColumn(target, F.coalesce("__n", F.lit(0))).drop("__id", "__n")
