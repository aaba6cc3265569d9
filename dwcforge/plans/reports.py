"""Curator reports and multi-collection jobs over a folder of export tables.

Reports aggregate first and compute per distinct value afterwards (labels,
normalised dates), so expensive expressions run once per value, not per row.
Jobs that publish write under a fresh folder in the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from .. import operators as O
from ..functions.dates import date_part, date_precision, normalize_timestamp_text
from ..functions.text import squash_whitespace, strip_token
from ..session import work_folder
from ..sinks.archive import ArchiveRefused, check_metadata, part_files, write_archives, write_descriptors
from ..sinks.delimited import read_back, write_delimited
from ..sources.tables import Tables
from . import collections as C
from .published_sql import PUBLISH_ALL_COLLECTIONS_SQL  # states what publish_all_collections_job returns
from .jobs import (
    EXTENSION_SEMI_JOIN_SQL,
    WS_SQL_CLASS,
    _clean_sql,
    _part_sql,
    _timestamp_sql,
    fish_core,
    fish_media,
    zoology_core_sql,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def zoology_core(spark: SparkSession, folder: str) -> DataFrame:
    """Published core rows of the four zoology collections, with ``collection`` and ``line_no``."""
    core = C.family_tables(spark, folder, "zoology").core
    return core.select(F.col("collectionCode").alias("collection"), "line_no", *C.ZOOLOGY_FIELDS)


def first_per_key(df: DataFrame, key: str = "occurrenceID", order: str = "line_no") -> DataFrame:
    """Keep-first by key in source order."""
    return O.drop_duplicate_rows(df, key, order)


# ---- media -----------------------------------------------------------------

def orphan_media_report(spark: SparkSession, folder: str) -> DataFrame:
    """Image rows of the zoology collections whose specimen is not published."""
    img = Tables(spark, folder).zoo_images.where(F.col("collection").isin(*C.ZOOLOGY))
    media = img.select(
        "line_no",
        "collection",
        F.concat_ws(":", F.lit(C.INSTITUTION), F.col("collection"),
                    F.coalesce(squash_whitespace(F.col("CatalogNumber")), F.lit("nan"))).alias("occurrenceID"),
        "ImageFileName",
    )
    core_ids = zoology_core(spark, folder).select("occurrenceID")
    return media.join(core_ids, "occurrenceID", "left_anti").select("line_no", "collection", "occurrenceID", "ImageFileName")


def media_per_specimen(spark: SparkSession, folder: str) -> DataFrame:
    """Images (repeats counted) and distinct files per published fish specimen."""
    core = fish_core(spark, folder)
    media = O.valid_media_rows(O.extension_semi_join(fish_media(spark, folder), core))
    return media.groupBy("occurrenceID").agg(
        F.count(F.lit(1)).alias("images"), F.count_distinct("identifier").alias("distinct_files")
    )


# ---- catalogue numbers and keys ---------------------------------------------

def duplicate_catalogue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue numbers exported more than once, with how many differing versions."""
    exp = Tables(spark, folder).zoo_export
    cleaned = exp.withColumn("catalogNumber", squash_whitespace(F.col("catalogNumber")))
    keyed = cleaned.where(F.coalesce(F.col("catalogNumber"), F.lit("")) != "")
    content = [c for c in keyed.columns if c not in ("line_no", "exported_at")]
    out = keyed.groupBy("collection", "catalogNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.min("line_no").alias("first_line"),
    )
    return out.where(F.col("lines") > 1)


def store_changes_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each incoming zoology occurrenceID: new, same as stored, or stale in the store."""
    incoming = first_per_key(zoology_core(spark, folder))
    stored = Tables(spark, folder).occurrence_store.select(
        "occurrenceID",
        F.col("eventDate").alias("s_eventDate"),
        F.col("country").alias("s_country"),
        F.col("catalogNumber").alias("s_catalogNumber"),
        F.lit(True).alias("stored"),
    )
    joined = incoming.join(stored, "occurrenceID", "left")
    same = (
        F.col("eventDate").eqNullSafe(F.col("s_eventDate"))
        & F.col("country").eqNullSafe(F.col("s_country"))
        & F.col("catalogNumber").eqNullSafe(F.col("s_catalogNumber"))
    )
    status = F.when(F.col("stored").isNull(), "new").when(same, "same").otherwise("stale")
    return joined.select("occurrenceID", status.alias("status"))


# ---- vocabularies and dates ---------------------------------------------------

def vocabulary_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw sex and life-stage value, its standardised label and its count."""
    exp = Tables(spark, folder).zoo_export
    sex = exp.groupBy(F.col("sex").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    sex = O.standardize_sex(sex.withColumn("sex", F.col("raw")), "sex", "label")
    life = exp.groupBy(F.col("lifeStage").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    life = O.standardize_life_stage(life.withColumn("lifeStage", F.col("raw")), "lifeStage")
    return _union(
        [
            sex.select(F.lit("sex").alias("field"), "raw", "label", "rows"),
            life.select(F.lit("lifeStage").alias("field"), "raw", F.col("lifeStage").alias("label"), "rows"),
        ]
    )


DATE_SOURCES = (
    ("zoo_export", "createdDate"),
    ("fossil_export", "DateStamp"),
    ("herbarium_export", "skapad"),
    ("herbarium_export", "uppdaterat"),
    ("cryptogam_export", "skapad_datum"),
    ("cryptogam_export", "aendrad_datum"),
)


def unparsed_dates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank date texts that the timestamp normaliser leaves unchanged, counted per source."""
    t = Tables(spark, folder)
    counts = _union(
        [
            t.get(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(f"{table}.{column}").alias("source"), "value", "rows")
            for table, column in DATE_SOURCES
        ]
    )
    kept = (F.col("value") != "") & (normalize_timestamp_text(F.col("value")) == F.col("value"))
    return counts.where(F.col("value").isNotNull() & kept).select("source", "value", "rows")


def event_date_precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per collection by how precisely the collection date is known."""
    t = Tables(spark, folder)

    def profile(df: DataFrame, collection, y: str, m: str, d: str, trim00: bool = False) -> DataFrame:
        month, day = F.col(m), F.col(d)
        if trim00:
            month, day = strip_token(month, "00"), strip_token(day, "00")
        parts = df.select(
            collection.alias("collection"),
            date_part(F.col(y)).alias("y"), date_part(month).alias("m"), date_part(day).alias("d"),
        )
        return parts.select("collection", date_precision(F.col("y"), F.col("m"), F.col("d")).alias("precision"))

    herbarium = F.when(F.coalesce(F.col("Herbarium").contains(C.POLLEN_MARK), F.lit(False)), "pollen").otherwise(
        "vascular"
    )
    rows = _union(
        [
            profile(t.zoo_export, F.col("collection"), "year", "month", "day", trim00=True),
            profile(t.herbarium_export, herbarium, "startaar", "startmaanad", "startdag"),
            profile(t.cryptogam_export, F.col("collection"), "insamlingsaar", "insamlingsmaanad", "insamlingsdag"),
            profile(t.fossil_export, F.col("collection"), "CollYear", "CollMonth", "CollDay"),
        ]
    )
    return rows.groupBy("collection", "precision").agg(F.count(F.lit(1)).alias("rows"))


# ---- names -------------------------------------------------------------------

def unresolved_taxon_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cryptogam lines by why their scientific name does or does not resolve."""
    t = Tables(spark, folder)
    exp = t.cryptogam_export.select("collection", "katalogID")
    cat = t.taxon_catalogue.select(F.col("katalogID").alias("c_id"), "katalognamnsID", F.lit(True).alias("in_cat"))
    names = t.taxon_names.where(F.col("namnID").isNotNull()).groupBy(F.col("namnID")).agg(
        F.count(F.lit(1)).alias("n_names")
    )
    joined = (
        exp.join(cat, exp["katalogID"] == cat["c_id"], "left")
        .join(names, F.col("katalognamnsID") == F.col("namnID"), "left")
    )
    reason = (
        F.when(F.col("katalogID").isNull(), "no_catalogue_id")
        .when(F.col("in_cat").isNull(), "not_in_catalogue")
        .when(F.col("katalognamnsID").isNull(), "no_name_id")
        .when(F.col("n_names").isNull(), "not_in_names")
        .when(F.col("n_names") > 1, "ambiguous")
        .otherwise("resolved")
    )
    return joined.groupBy("collection", reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


# ---- sinks ---------------------------------------------------------------------

def delimited_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fish core as tab-separated UTF-8 and read the file back."""
    out = os.path.join(work_folder(spark, "fish-core"), "occurrence")
    core = fish_core(spark, folder).select("occurrenceID", "catalogNumber", "eventDate", "modified", "country")
    write_delimited(core, out, sep="\t", encoding="utf-8")
    return read_back(spark, out, sep="\t")


_ARCHIVE_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("archived", BooleanType()),
        StructField("core_rows", LongType()),
        StructField("media_rows", LongType()),
    ]
)


def archive_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """A Darwin Core archive per zoology collection, refused when metadata or keys are invalid.

    One pass builds the cores and media of all four collections; the archives
    are written together, partitioned by collection.
    """
    from .dataset import build_dataset

    root = work_folder(spark, "archives")
    tables = build_dataset(spark, C.zoology_config(None), C.zoology_family_inputs(spark, folder), strict=True)
    meta = C.metadata_by_dataset(spark, folder, C.ZOOLOGY)
    report = write_archives(
        spark, tables.core, tables.media, meta, root, "collectionCode", first_by="line_no"
    )
    results = []
    for c in C.ZOOLOGY:
        r = report.written.get(c)
        results.append((c, r is not None, r.core_rows if r else 0, r.media_rows if r else 0))
    return spark.createDataFrame(results, _ARCHIVE_SCHEMA)


def step_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, dropped for a blank catalogue number, and written by the fish core job.

    The counts are observed while the core file is written: no extra pass.
    """
    from .dataset import build_dataset

    counter = O.StepCounter()

    def counted_drop(df: DataFrame, column_to_check: str) -> DataFrame:
        before = counter.count(df, "before_drop")
        return counter.count(O.drop_empty_rows(before, column_to_check), "after_drop")

    fish = Tables(spark, folder).zoo_export.where(F.col("collection") == "fish")
    read = counter.count(fish, "read")
    result = build_dataset(spark, C.zoology_config("fish"), {"occurrence": read}, {"drop_empty_rows": counted_drop})
    written = counter.count(result.core, "written")
    write_delimited(written, os.path.join(work_folder(spark, "fish-steps"), "occurrence"))
    counts = dict(counter.results())
    rows = [
        ("read", counts["read"]),
        ("blank_catalogue_dropped", counts["before_drop"] - counts["after_drop"]),
        ("written", counts["written"]),
    ]
    return spark.createDataFrame(rows, "step string, rows long")


# ---- everything at once -----------------------------------------------------------

ALL_DATASETS = C.ZOOLOGY + C.BIRDS_MAMMALS + ("animals", "plants") + C.CRYPTOGAMS + ("vascular", "pollen")


def all_collections_core(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Union of every collection's published core: collection, occurrenceID, catalogNumber, eventDate.

    ``extra`` names further core columns to keep. Zoology, birds and mammals, and
    cryptogams are built as families (one pass each); the others one dataset at a time.
    """
    fields = ["occurrenceID", "catalogNumber", "eventDate", *extra]
    parts = [
        C.family_tables(spark, folder, family).core.select(F.col("collectionCode").alias("collection"), *fields)
        for family in ("zoology", "birds_mammals", "cryptogams")
    ]
    for d in ("animals", "plants", "vascular", "pollen"):
        parts.append(C.collection_tables(spark, folder, d).core.select(F.lit(d).alias("collection"), *fields))
    return _union(parts)


def publish_all_collections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every collection in one run: one file set and one archive per collection.

    The union is written once, partitioned by collection, with every row. An
    archive needs unique keys, so it takes the first line of each occurrenceID,
    and none without one; archives are written for the collections whose
    metadata is valid, each completed with its descriptors. Returns the union
    as written.
    """
    root = work_folder(spark, "all-collections")
    union = all_collections_core(spark, folder, extra=("line_no",)).persist(StorageLevel.DISK_ONLY)
    files = os.path.join(root, "occurrence")
    write_delimited(union.drop("line_no"), files, partition_by=["collection"])
    written = read_back(spark, files)
    meta = {r["dataset"]: r.asDict() for r in Tables(spark, folder).dataset_meta.collect()}
    valid = []
    for r in union.select("collection").distinct().collect():
        try:
            check_metadata(meta.get(r["collection"], {}))
        except ArchiveRefused:
            continue
        valid.append(r["collection"])
    if valid:
        archives = os.path.join(root, "archives")
        first = F.min_by(F.struct("catalogNumber", "eventDate"), "line_no").alias("first")
        keyed = (
            union.where(F.col("collection").isin(*valid) & (F.trim("occurrenceID") != ""))
            .groupBy("collection", "occurrenceID").agg(first)
            .select("collection", "occurrenceID", "first.*")
        )
        write_delimited(keyed, archives, partition_by=["collection"])
        core_cols = ["occurrenceID", "catalogNumber", "eventDate"]
        for d in valid:
            part = os.path.join(archives, f"collection={d}")
            write_descriptors(spark, part, meta[d], core_cols, part_files(spark, part))
    union.unpersist()
    return written.select("collection", "occurrenceID", "catalogNumber", "eventDate")


# ---- reference SQL (DuckDB, tables as views by name) ------------------------------

UNRESOLVED_TAXON_REPORT_SQL = """
WITH names AS (SELECT namnID, count(*) AS n FROM taxon_names WHERE namnID IS NOT NULL GROUP BY namnID)
SELECT c.collection,
  CASE WHEN c.katalogID IS NULL THEN 'no_catalogue_id'
       WHEN t.katalogID IS NULL THEN 'not_in_catalogue'
       WHEN t.katalognamnsID IS NULL THEN 'no_name_id'
       WHEN n.n IS NULL THEN 'not_in_names'
       WHEN n.n > 1 THEN 'ambiguous'
       ELSE 'resolved' END AS reason,
  count(*) AS rows
FROM cryptogam_export c
LEFT JOIN taxon_catalogue t ON c.katalogID = t.katalogID
LEFT JOIN names n ON t.katalognamnsID = n.namnID
GROUP BY ALL
"""


def _precision_sql(table: str, collection_sql: str, y: str, m: str, d: str) -> str:
    return f"""
SELECT collection,
  CASE WHEN y <> '' AND m <> '' AND d <> '' THEN 'day' WHEN y <> '' AND m <> '' THEN 'month'
       WHEN y <> '' THEN 'year' ELSE 'none' END AS precision
FROM (SELECT {collection_sql} AS collection, {_part_sql(y)} AS y, {_part_sql(m)} AS m, {_part_sql(d)} AS d
      FROM {table})"""


def _zoo_trimmed(col: str) -> str:
    ws = WS_SQL_CLASS + "*"
    return f"regexp_replace({col}, '^{ws}00+{ws}|{ws}00+{ws}$', '', 'g')"


EVENT_DATE_PRECISION_PROFILE_SQL = (
    "SELECT collection, precision, count(*) AS rows FROM ("
    + _precision_sql("zoo_export", "collection", "year", _zoo_trimmed("month"), _zoo_trimmed("day"))
    + "\nUNION ALL"
    + _precision_sql(
        "herbarium_export",
        "CASE WHEN coalesce(contains(Herbarium, 'Pollensamlingen'), false) THEN 'pollen' ELSE 'vascular' END",
        "startaar", "startmaanad", "startdag",
    )
    + "\nUNION ALL"
    + _precision_sql("cryptogam_export", "collection", "insamlingsaar", "insamlingsmaanad", "insamlingsdag")
    + "\nUNION ALL"
    + _precision_sql("fossil_export", "collection", "CollYear", "CollMonth", "CollDay")
    + "\n) GROUP BY ALL"
)

_MEDIA_ID_SQL = "'XNM:' || collection || ':' || coalesce({clean}, 'nan')"

ORPHAN_MEDIA_REPORT_SQL = f"""
SELECT line_no, collection, occurrenceID, ImageFileName FROM (
  SELECT line_no, collection, {_MEDIA_ID_SQL.format(clean=_clean_sql('CatalogNumber'))} AS occurrenceID, ImageFileName
  FROM zoo_images WHERE collection IN ('fish', 'herptiles', 'invertebrates', 'invertebrate_types')) m
WHERE occurrenceID NOT IN (SELECT occurrenceID FROM ({zoology_core_sql()}))
"""

MEDIA_PER_SPECIMEN_SQL = f"""
SELECT occurrenceID, count(*) AS images, count(DISTINCT identifier) AS distinct_files
FROM ({EXTENSION_SEMI_JOIN_SQL}) WHERE identifier IS NOT NULL AND identifier <> ''
GROUP BY occurrenceID
"""

STORE_CHANGES_REPORT_SQL = f"""
WITH z AS ({zoology_core_sql(keep="line_no, ")}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY occurrenceID ORDER BY line_no) AS rn FROM z) WHERE rn = 1)
SELECT f.occurrenceID,
  CASE WHEN s.occurrenceID IS NULL THEN 'new'
       WHEN f.eventDate IS NOT DISTINCT FROM s.eventDate AND f.country IS NOT DISTINCT FROM s.country
            AND f.catalogNumber IS NOT DISTINCT FROM s.catalogNumber THEN 'same'
       ELSE 'stale' END AS status
FROM firsts f LEFT JOIN occurrence_store s ON f.occurrenceID = s.occurrenceID
"""

_ZOO_CONTENT = (
    "collection, catalogNumber, individualCount, year, month, day, endYear, endMonth, endDay, dateIdentified, "
    "createdDate, continent, country, stateProvince, waterBody, locality, expeditionName, synonyms, sex, lifeStage, "
    "Preservation, recordedBy, scientificName"
)

DUPLICATE_CATALOGUE_REPORT_SQL = f"""
WITH k AS (SELECT * REPLACE ({_clean_sql('catalogNumber')} AS catalogNumber) FROM zoo_export)
SELECT collection, catalogNumber, count(*) AS lines, count(DISTINCT ROW({_ZOO_CONTENT})) AS versions,
       min(line_no) AS first_line
FROM k WHERE catalogNumber IS NOT NULL AND catalogNumber <> ''
GROUP BY collection, catalogNumber HAVING count(*) > 1
"""

UNPARSED_DATES_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS source, v AS value, count(*) AS rows FROM (SELECT {column} AS v FROM {table})
WHERE v IS NOT NULL AND v <> '' AND {_timestamp_sql('v')} = v GROUP BY v"""
    for table, column in DATE_SOURCES
)

STEP_ROW_COUNTS_SQL = f"""
WITH f AS (SELECT {_clean_sql('catalogNumber')} AS cat FROM zoo_export WHERE collection = 'fish')
SELECT 'read' AS step, count(*) AS rows FROM f
UNION ALL SELECT 'blank_catalogue_dropped', count(*) FILTER (WHERE cat IS NULL OR cat = '') FROM f
UNION ALL SELECT 'written', count(*) FILTER (WHERE cat IS NOT NULL AND cat <> '') FROM f
"""

DELIMITED_SINK_SQL = f"""
SELECT occurrenceID, catalogNumber, eventDate, modified, country FROM ({zoology_core_sql(('fish',))})
"""


def _metadata_ok_sql() -> str:
    return " AND ".join(
        f"coalesce(regexp_replace({f}, '^{WS_SQL_CLASS}+|{WS_SQL_CLASS}+$', '', 'g'), '') <> ''"
        for f in ("dataset_name", "description", "citation", "rights", "license")
    )


ARCHIVE_EXPORT_SQL = f"""
WITH core AS ({zoology_core_sql(keep="collection AS c, ")}),
ids AS (SELECT DISTINCT c, occurrenceID FROM core),
media AS (
  SELECT collection AS c, {_MEDIA_ID_SQL.format(clean=_clean_sql('CatalogNumber'))} AS occurrenceID,
         {_clean_sql('ImageFileName')} AS identifier
  FROM zoo_images),
kept AS (SELECT m.c, count(*) AS n FROM media m JOIN ids USING (c, occurrenceID)
         WHERE identifier IS NOT NULL AND identifier <> '' GROUP BY m.c),
cols AS (SELECT * FROM (VALUES ('fish'), ('herptiles'), ('invertebrates'), ('invertebrate_types')) v(c))
SELECT cols.c AS dataset, coalesce(ok, false) AS archived,
       CASE WHEN coalesce(ok, false) THEN (SELECT count(*) FROM ids WHERE ids.c = cols.c) ELSE 0 END AS core_rows,
       CASE WHEN coalesce(ok, false) THEN coalesce(kept.n, 0) ELSE 0 END AS media_rows
FROM cols LEFT JOIN (SELECT dataset, {_metadata_ok_sql()} AS ok FROM dataset_meta) d ON d.dataset = cols.c
LEFT JOIN kept ON kept.c = cols.c
"""


# ---- further curator reports ---------------------------------------------------------

def media_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Image files listed under more than one specimen of a collection.

    An image file belongs to one specimen; a file name keyed to several
    catalogue numbers points at a mis-keyed image row. Names and numbers are
    whitespace-cleaned; blank names are ignored. One row per (collection,
    file) with its number of specimens and of image rows.
    """
    img = Tables(spark, folder).zoo_images
    keyed = img.select(
        "collection",
        squash_whitespace(F.col("ImageFileName")).alias("identifier"),
        F.concat_ws(":", F.lit(C.INSTITUTION), F.col("collection"),
                    F.coalesce(squash_whitespace(F.col("CatalogNumber")), F.lit("nan"))).alias("occurrenceID"),
    ).where(F.coalesce(F.col("identifier"), F.lit("")) != "")
    out = keyed.groupBy("collection", "identifier").agg(
        F.count_distinct("occurrenceID").alias("specimens"), F.count(F.lit(1)).alias("rows")
    )
    return out.where(F.col("specimens") > 1)


# Name-lookup flags that mark a name as the current one.
CURRENT_NAME_FLAGS = ("ja", "Ja", "j")


def current_name_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cryptogam lines per collection by whether their resolved name is current.

    Lines resolve through the catalogue and the name lookup (null keys match,
    repeated names multiply, as in publishing). status: 'current' when the
    name's flag is ja/Ja/j, 'not_current' for another non-blank flag,
    'unflagged' for a blank flag, 'unresolved' without a name.
    """
    t = Tables(spark, folder)
    joined = O.chained_lookup_join(
        t.cryptogam_export.select("collection", "katalogID"),
        [
            {"source": "katalog", "left_on": "katalogID", "right_on": "katalogID"},
            {"source": "namn", "left_on": "katalognamnsID", "right_on": "namnID"},
        ],
        {
            "katalog": t.taxon_catalogue.select("katalogID", "katalognamnsID"),
            "namn": t.taxon_names.select("namnID", "namn", "aktuellt_namn"),
        },
    )
    flag = squash_whitespace(F.col("aktuellt_namn"))
    status = (
        F.when(F.col("namn").isNull(), "unresolved")
        .when(flag.isin(*CURRENT_NAME_FLAGS), "current")
        .when(F.coalesce(flag, F.lit("")) == "", "unflagged")
        .otherwise("not_current")
    )
    return joined.groupBy("collection", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


MEDIA_FILE_AUDIT_SQL = f"""
SELECT collection, identifier, count(DISTINCT occurrenceID) AS specimens, count(*) AS rows FROM (
  SELECT collection, {_clean_sql('ImageFileName')} AS identifier,
         'XNM:' || collection || ':' || coalesce({_clean_sql('CatalogNumber')}, 'nan') AS occurrenceID
  FROM zoo_images)
WHERE identifier IS NOT NULL AND identifier <> ''
GROUP BY collection, identifier HAVING count(DISTINCT occurrenceID) > 1
"""

CURRENT_NAME_REPORT_SQL = f"""
SELECT c.collection,
  CASE WHEN n.namn IS NULL THEN 'unresolved'
       WHEN {_clean_sql('n.aktuellt_namn')} IN ('ja', 'Ja', 'j') THEN 'current'
       WHEN coalesce({_clean_sql('n.aktuellt_namn')}, '') = '' THEN 'unflagged'
       ELSE 'not_current' END AS status,
  count(*) AS rows
FROM cryptogam_export c
LEFT JOIN taxon_catalogue t ON c.katalogID IS NOT DISTINCT FROM t.katalogID
LEFT JOIN taxon_names n ON t.katalognamnsID IS NOT DISTINCT FROM n.namnID
GROUP BY ALL
"""


# Coordinate text columns whose tokens the DMS cleaner is applied to.
COORDINATE_SOURCES = (("fossil_export", "Latitude"), ("fossil_export", "Longitude"))

# A token the DMS cleaner rewrites: degrees, '°', minutes, "'", seconds, one or two "'", hemisphere.
DMS_TOKEN = r"^[0-9]+°[0-9]*'[0-9]*''?[NSEW]"


def coordinate_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate tokens that are not DMS, per source column, with counts.

    Each text is split on whitespace inside its task (a generator, not a
    join); tokens that the DMS cleaner would keep unchanged because they do
    not start like a DMS coordinate are counted, to show which notations the
    cleaner does not cover yet.
    """
    t = Tables(spark, folder)
    parts = []
    for table, column in COORDINATE_SOURCES:
        tokens = t.get(table).select(
            F.lit(f"{table}.{column}").alias("source"),
            F.explode(F.split(squash_whitespace(F.col(column)), " ")).alias("token"),
        )
        parts.append(tokens)
    tokens = _union(parts).where((F.col("token") != "") & ~F.col("token").rlike(DMS_TOKEN))
    return tokens.groupBy("source", "token").agg(F.count(F.lit(1)).alias("rows"))


COORDINATE_TEXT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS source, token, count(*) AS rows FROM (
  SELECT unnest(string_split({_clean_sql(column)}, ' ')) AS token FROM {table})
WHERE token <> '' AND NOT regexp_matches(token, '{DMS_TOKEN.replace("'", "''")}')
GROUP BY token"""
    for table, column in COORDINATE_SOURCES
)
