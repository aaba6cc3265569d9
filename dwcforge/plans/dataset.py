"""Whole-dataset runs: every source's recipe, lookups, joins, clean-up and sinks.

A dataset config has one entry per source plus ``merges`` and
``dwca_metadata``. The ``occurrence`` source is the core, ``multimedia`` the
extension, every other source a lookup. A source is read from its ``extract``
block (delimited files) or taken from ``inputs`` (any DataFrame, for example a
Parquet table). Sink switches live in each source's ``load`` block:

``write_to_file``  ``targetFilePath``, ``delimiter`` (tab), ``encoding``
``write_to_db``    ``table_path`` of a Parquet table folder, or ``jdbc_url`` and
                   ``database_table`` (with ``jdbc_properties``, ``batch_size``);
                   ``database_table_pk_column``
``write_to_dwca``  ``dwcaPath`` (core load block only)

A config with ``dataset_column`` publishes several datasets in one run: that
column names each row's dataset, files are written partitioned by it, and one
archive per dataset is written, with ``dwca_metadata`` mapping each dataset to
its metadata.

Settings are checked before anything is written. The core and media results
are persisted once when several sinks read them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .. import operators as O
from ..session import written
from ..sinks.archive import ArchiveRefused, write_archive, write_archives
from ..sinks.delimited import write_delimited
from ..sinks.table import JdbcTable, LoadReport, ParquetTable, insert_if_absent
from ..sources.csv import dense_positions, read_delimited
from .recipe import Step, apply_recipe

log = logging.getLogger(__name__)

RESERVED = ("dataset", "merges", "database", "dwca_metadata")


@dataclass
class DatasetResult:
    """Lazy outputs of a dataset run plus what the sinks reported."""

    core: DataFrame
    media: DataFrame
    sources: dict[str, DataFrame] = field(default_factory=dict)
    loads: dict[str, LoadReport] = field(default_factory=dict)
    files: dict[str, str] = field(default_factory=dict)
    archive: dict[str, object] = field(default_factory=dict)


def source_names(config: Mapping) -> list[str]:
    """Top-level entries that describe a source."""
    return [
        k for k, v in config.items()
        if k not in RESERVED and isinstance(v, Mapping) and ("extract" in v or "mapping" in v or "transformations" in v)
    ]


def read_source(spark: SparkSession, source: Mapping) -> DataFrame:
    """Read a source's ``extract`` block with the delimited reader.

    ``position_col`` names a column for each record's place (from 1) in all files
    together, in list order; steps that go by file order take it as ``order_by``.

    Lookups and sinks read a source several times, so its rows are parsed once and
    written to the shared folder. Names that differ only in case can't be stored
    side by side; such a source is parsed each time.
    """
    ex = source.get("extract") or {}
    paths = ex.get("srcFilePath")
    if not paths:
        raise ValueError("extract.srcFilePath is not set")
    position = ex.get("position_col")
    helpers = {name: ex.get(name) or (f"__{name}" if position else None) for name in ("file_col", "record_col", "order_col")}
    rows = read_delimited(
        spark,
        paths,
        sep=ex.get("delimiter", ","),
        encoding=ex.get("encoding", "utf-8"),
        dtype={k: v for k, v in (ex.get("dtype") or {}).items() if v not in ("str", "string", str)},
        multi_line=ex.get("multi_line", True),
        skip_rows=ex.get("skiprows") or 0,
        n_rows=ex.get("nrows"),
        **helpers,
    )
    if position:
        rows = dense_positions(rows, *helpers.values(), position).drop(*(v for k, v in helpers.items() if not ex.get(k)))
    distinct = len({c.lower() for c in rows.columns}) == len(rows.columns)
    return written(rows, "source") if distinct and rows.columns else rows


def check_sink_settings(config: Mapping) -> None:
    """Raise before any write if a switched-on sink lacks its settings."""
    for name in ("occurrence", "multimedia"):
        load = (config.get(name) or {}).get("load") or {}
        if load.get("write_to_db"):
            if not load.get("database_table_pk_column"):
                raise ValueError(f"{name}.load.database_table_pk_column is required when write_to_db is on")
            if not (load.get("table_path") or (load.get("jdbc_url") and load.get("database_table"))):
                raise ValueError(f"{name}.load needs table_path, or jdbc_url and database_table, for write_to_db")
            if not (load.get("order_by") or (config.get(name) or {}).get("order_by")):
                raise ValueError(f"{name} needs order_by for write_to_db: of equal keys the first row is loaded")
    core_load = (config.get("occurrence") or {}).get("load") or {}
    if core_load.get("write_to_dwca") and not core_load.get("dwcaPath"):
        log.error("write_to_dwca is on but dwcaPath is not set; no archive will be written")


def build_dataset(
    spark: SparkSession,
    config: Mapping,
    inputs: Mapping[str, DataFrame] | None = None,
    custom_steps: Mapping[str, Step] | None = None,
    strict: bool = True,
    counter: O.StepCounter | None = None,
) -> DatasetResult:
    """The lazy core and media tables of a dataset, without running any sink.

    With a ``counter``, every source's rows per step are observed (labelled by
    source name) and read after a sink has run.

    A source that fails while its plan is built is an error; with ``strict``
    switched off it is left out with a warning, as are unknown steps. An absent
    core is always an error.
    """
    inputs = dict(inputs or {})
    sources: dict[str, DataFrame] = {}
    read: list[tuple[Mapping, DataFrame]] = []  # sources may share their files
    for name in source_names(config):
        src = config[name]
        if name not in inputs and not (src.get("extract") or {}).get("srcFilePath"):
            log.info("source %r has no input; treated as absent", name)
            continue
        try:
            raw = inputs.get(name) or next((df for extract, df in read if extract == src["extract"]), None)
            if raw is None:
                raw = read_source(spark, src)
                read.append((src["extract"], raw))
            sources[name] = apply_recipe(raw, src, custom_steps, strict, counter, name)
        except Exception:
            if strict:
                raise
            log.exception("source %r failed; it is left out", name)
    if "occurrence" not in sources:
        raise KeyError("dataset has no usable occurrence source")
    media_mapping = ((config.get("multimedia") or {}).get("mapping") or {}).values()
    media = O.ensure_extension(spark, sources.get("multimedia"), list(media_mapping))
    core = O.chained_lookup_join(sources["occurrence"], config.get("merges") or [], sources)
    core = O.normalize_nulls(core)
    if "multimedia" in sources:
        media = O.normalize_nulls(O.extension_semi_join(media, core))
    core_fields = ((config.get("occurrence") or {}).get("load") or {}).get("dwc_fields") or []
    media_fields = ((config.get("multimedia") or {}).get("load") or {}).get("dwc_fields") or []
    return DatasetResult(
        core=O.select_output_fields(core, list(core_fields)),
        media=O.select_output_fields(media, list(media_fields)),
        sources=sources,
    )


def publish_dataset(
    spark: SparkSession,
    config: Mapping,
    inputs: Mapping[str, DataFrame] | None = None,
    custom_steps: Mapping[str, Step] | None = None,
    strict: bool = True,
) -> DatasetResult:
    """Build the dataset, then run the switched-on sinks: files, table loads, archive."""
    check_sink_settings(config)
    result = build_dataset(spark, config, inputs, custom_steps, strict)
    outputs = {"occurrence": result.core, "multimedia": result.media}
    loads = {n: (config.get(n) or {}).get("load") or {} for n in outputs}
    readers = {n: sum(bool(loads[n].get(k)) for k in ("write_to_file", "write_to_db")) for n in outputs}
    if loads["occurrence"].get("write_to_dwca"):
        readers["occurrence"] += 1
        readers["multimedia"] += 1
    for n, df in outputs.items():
        if readers[n] > 1:
            outputs[n] = df.persist(StorageLevel.MEMORY_AND_DISK)
    by = config.get("dataset_column")
    for n, df in outputs.items():
        load = loads[n]
        if load.get("write_to_file"):
            path = load.get("targetFilePath") or f"{n}_output"
            parts = [by] if by and by in df.columns else None
            write_delimited(df, path, sep=load.get("delimiter", "\t"), encoding=load.get("encoding", "utf-8"),
                            partition_by=parts)
            result.files[n] = path
        if load.get("write_to_db"):
            order = load.get("order_by") or config[n]["order_by"]
            target = (
                JdbcTable(spark, load["jdbc_url"], load["database_table"], load.get("jdbc_properties"),
                          int(load.get("batch_size", 1000)))
                if load.get("jdbc_url") else ParquetTable(spark, load["table_path"])
            )
            result.loads[n] = insert_if_absent(
                spark, df, target, load["database_table_pk_column"], order
            )
    core_load = loads["occurrence"]
    order = (config.get("occurrence") or {}).get("order_by")
    if core_load.get("write_to_dwca") and core_load.get("dwcaPath") and by:
        media = outputs["multimedia"] if by in outputs["multimedia"].columns else None
        report = write_archives(
            spark, outputs["occurrence"], media, config.get("dwca_metadata") or {}, core_load["dwcaPath"], by,
            first_by=order,
        )
        result.archive = {
            **{d: {"archived": True, "core_rows": r.core_rows, "media_rows": r.media_rows, "path": r.path}
               for d, r in report.written.items()},
            **{d: {"archived": False, "core_rows": 0, "media_rows": 0, "reason": why} for d, why in report.refused.items()},
        }
    elif core_load.get("write_to_dwca") and core_load.get("dwcaPath"):
        try:
            report = write_archive(
                spark, outputs["occurrence"], outputs["multimedia"], config.get("dwca_metadata") or {},
                core_load["dwcaPath"], first_by=order,
            )
            result.archive = {"archived": True, "core_rows": report.core_rows, "media_rows": report.media_rows,
                              "path": report.path}
        except ArchiveRefused as refused:
            log.error("archive refused: %s", refused)
            result.archive = {"archived": False, "core_rows": 0, "media_rows": 0, "reason": str(refused)}
    for n, df in outputs.items():
        if df.is_cached:
            df.unpersist()
    return result
