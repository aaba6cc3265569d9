"""Ready-to-run jobs, one per operator, over a folder of export tables.

Each job takes ``(spark, folder)``: ``folder`` holds one Parquet table per
export (``zoo_export``, ``fossil_export``, ...). A job runs one operator the
way the collection recipes use it, over the whole table, and returns the
columns that show its effect. They double as worked examples of the API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import operators as O
from ..functions.text import squash_whitespace
from ..sinks.table import conform_to_table
from ..sources.tables import Tables
from . import collections as C
from .recipe import apply_recipe


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---- projections ---------------------------------------------------------

def rename_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cryptogam export columns renamed to Darwin Core terms; an absent name is ignored."""
    mapping = {
        "registreringsnummer_text": "catalogNumber", "aendrad_datum": "modified", "lokal": "locality",
        "land": "country", "insamlare": "recordedBy", "insamlingsaar": "year", "insamlingsmaanad": "month",
        "insamlingsdag": "day", "saknas": "missingColumn",
    }
    out = O.rename_columns(_t(spark, folder).cryptogam_export, mapping)
    return out.select("line_no", "catalogNumber", "modified", "locality", "country", "recordedBy", "year", "month", "day")


def constant_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe defaults on the herbarium export; an existing column is overwritten."""
    defaults = {"basisOfRecord": "PreservedSpecimen", "institutionCode": C.INSTITUTION,
                "kingdom": "Plantae", "Herbarium": "S"}
    out = O.constant_columns(_t(spark, folder).herbarium_export, defaults)
    return out.select("line_no", "basisOfRecord", "institutionCode", "kingdom", "Herbarium")


def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fossil export without Identifier and Treatment; an absent name is ignored."""
    out = O.drop_columns(_t(spark, folder).fossil_export, ["Identifier", "Treatment", "missing"])
    return out.select("line_no", "CatalogueID", "Phylum")


def drop_unmapped_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zoology export without the zoology recipe's unmapped columns."""
    unmapped = C.zoology_config("fish")["occurrence"]["unmapped"]
    out = O.drop_unmapped_columns(_t(spark, folder).zoo_export, unmapped)
    return out.select("line_no", "catalogNumber", "year", "sex")


def select_output_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fossil export projected to an output field list that names an absent field."""
    return O.select_output_fields(
        _t(spark, folder).fossil_export, ["CatalogueID", "Genus", "Species", "absentField", "Country"]
    )


def empty_extension_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """The bird dataset has no image source: its media extension is an empty, typed table."""
    media = C.collection_tables(spark, folder, "birds").media
    return media.select("occurrenceID", "identifier", "creator", "description", "license")


# ---- filters ---------------------------------------------------------------

def drop_empty_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zoology lines with a catalogue number that is neither null nor ''."""
    return O.drop_empty_rows(_t(spark, folder).zoo_export, "catalogNumber").select("line_no", "catalogNumber")


def select_matched_string_job(spark: SparkSession, folder: str) -> DataFrame:
    """Herbarium lines whose Herbarium matches 'Pollen'."""
    return O.select_matched_string(_t(spark, folder).herbarium_export, "Herbarium", "Pollen").select(
        "line_no", "Herbarium"
    )


def drop_matched_string_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cryptogam image paths without thumbnail ('tumme') and large ('stor') variants."""
    out = O.drop_matched_string(_t(spark, folder).cryptogam_images, "webbsoekvaeg1", "tumme")
    out = O.drop_matched_string(out, "webbsoekvaeg1", "stor")
    return out.select("line_no", "webbsoekvaeg1")


def fish_media(spark: SparkSession, folder: str) -> DataFrame:
    """Fish image rows keyed like the core: occurrenceID from the cleaned catalogue number."""
    img = _t(spark, folder).zoo_images.where(F.col("collection") == "fish")
    return img.select(
        "line_no",
        F.concat_ws(":", F.lit(C.INSTITUTION), F.lit("fish"),
                    F.coalesce(squash_whitespace(F.col("CatalogNumber")), F.lit("nan"))).alias("occurrenceID"),
        squash_whitespace(F.col("ImageFileName")).alias("identifier"),
        "ImageFileName",
    )


def valid_media_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fish image rows with a non-blank identifier, as the archive extension takes them."""
    return O.valid_media_rows(fish_media(spark, folder)).select("occurrenceID", "identifier")


# ---- cleaning ----------------------------------------------------------------

def clean_whitespace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace trimmed and collapsed in every string column of the zoology export."""
    out = O.clean_whitespace(_t(spark, folder).zoo_export)
    return out.select("line_no", "catalogNumber", "locality", "recordedBy", "createdDate", "exported_at")


def add_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Image file names turned into media URLs."""
    out = O.add_prefix(_t(spark, folder).zoo_images, "ImageFileName", C.MEDIA_URL.format(dataset="fish"))
    return out.select("line_no", "ImageFileName")


def occurrence_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """occurrenceID from institution, collection and the catalogue number as given."""
    df = _t(spark, folder).zoo_export.select(
        "*", F.lit(C.INSTITUTION).alias("institutionCode"), F.col("collection").alias("collectionCode")
    )
    return O.occurrence_id(df).select("occurrenceID", "line_no", "catalogNumber")


def trim_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month and day without '00' runs at either end; dateIdentified without '-' runs."""
    out = O.trim_value(_t(spark, folder).zoo_export, "month", "00")
    out = O.trim_value(out, "day", "00")
    out = O.trim_value(out, "dateIdentified", "-")
    return out.select("line_no", "month", "day", "dateIdentified")


def replace_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place placeholders and nulls replaced by '' in country, stateProvince and waterBody."""
    out = O.replace_values(_t(spark, folder).zoo_export, ["country"], list(C.COUNTRY_PLACEHOLDERS), "")
    out = O.replace_values(out, ["country", "stateProvince", "waterBody"], list(C.PLACE_PLACEHOLDERS), "")
    return out.select("line_no", "country", "stateProvince", "waterBody")


def normalize_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null and null-like words as '' in every string column."""
    out = O.normalize_nulls(_t(spark, folder).zoo_export)
    return out.select("line_no", "catalogNumber", "country", "sex", "individualCount")


def move_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Greenland and Iceland moved from Country to RegionState."""
    out = O.move_entities(_t(spark, folder).fossil_export, "Country", "RegionState", ["Greenland", "Iceland"])
    return out.select("line_no", "Country", "RegionState")


def move_continents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Continent names moved from Country into a new continent column."""
    out = O.move_continents(_t(spark, folder).fossil_export, "Country", "continent")
    return out.select("line_no", "Country", "continent")


def move_oceans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ocean names moved from Country into a new waterBody column."""
    out = O.move_oceans(_t(spark, folder).fossil_export, "Country", "waterBody")
    return out.select("line_no", "Country", "waterBody")


def fossil_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fossil locality, padded month and day, and createdDate from the date stamp."""
    df = O.rename_columns(_t(spark, folder).fossil_export, {"CollMonth": "month", "CollDay": "day", "DateStamp": "modified"})
    return O.fossil_fields(df).select("line_no", "locality", "month", "day", "createdDate")


def dynamic_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped zoology fields packed into a JSON object; an absent column is left out."""
    cols = ["expeditionName", "endYear", "endMonth", "endDay", "synonyms", "noSuchColumn"]
    return O.dynamic_properties(_t(spark, folder).zoo_export, cols).select("line_no", "dynamicProperties")


# ---- vocabularies and similarity ----------------------------------------------

def standardize_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed sex plus its controlled label."""
    return O.standardize_sex(_t(spark, folder).zoo_export).select("line_no", "sex", "sex_p")


def standardize_life_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Life stage rewritten to its controlled value."""
    return O.standardize_life_stage(_t(spark, folder).zoo_export).select("line_no", "lifeStage")


def fuzzy_merge_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Author and Authority merged into one authorship text."""
    out = O.fuzzy_merge_columns(_t(spark, folder).fossil_export, "Author", "Authority", "scientificNameAuthorship")
    return out.select("line_no", "scientificNameAuthorship")


# ---- dates, coordinates, lists -------------------------------------------------

def partial_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """eventDate from year, month and day text."""
    return O.partial_date(_t(spark, folder).zoo_export, "year", "month", "day", "eventDate").select(
        "line_no", "eventDate"
    )


def normalize_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """createdDate as ISO UTC milliseconds, or as it came."""
    return O.normalize_timestamp(_t(spark, folder).zoo_export, "createdDate").select("line_no", "createdDate")


def dms_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verbatim latitude and longitude from degree, minute, second and direction columns."""
    df = O.dms_coordinates(_t(spark, folder).herbarium_export, "latitud_grader", "latitud_minuter",
                           "latitud_sekuder", "latitud_riktning", "verbatimLatitude")
    df = O.dms_coordinates(df, "longitud_grader", "longitud_minuter", "longitud_sekunder",
                           "longitud_riktning", "verbatimLongitude")
    return df.select("line_no", "verbatimLatitude", "verbatimLongitude")


def normalize_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fossil latitude text with its DMS tokens in regular form."""
    return O.normalize_coordinates(_t(spark, folder).fossil_export, "Latitude").select("line_no", "verbatimCoordinates")


def split_and_explode_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per media name listed in AssociatedMedia."""
    out = O.split_and_explode(_t(spark, folder).fossil_export, "AssociatedMedia", "/", position="pos")
    return out.select("line_no", "pos", F.col("AssociatedMedia").alias("media"))


# ---- joins ---------------------------------------------------------------------

def lookup_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cryptogam specimens left-joined to the taxon catalogue; null keys match."""
    t = _t(spark, folder)
    out = O.lookup_join(t.cryptogam_export, t.taxon_catalogue, "katalogID")
    return out.select("line_no", "katalogID", "collection_x", "collection_y", "katalognamnsID")


def chained_lookup_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue join, then the name join on a column the first one brought."""
    t = _t(spark, folder)
    merges = [
        {"source": "katalog", "left_on": "katalogID", "right_on": "katalogID", "how": "left"},
        {"source": "namn", "left_on": "katalognamnsID", "right_on": "namnID", "how": "left"},
    ]
    out = O.chained_lookup_join(t.cryptogam_export, merges, {"katalog": t.taxon_catalogue, "namn": t.taxon_names})
    return out.select("line_no", "katalogID", "katalognamnsID", "namnID", "namn")


def fish_core(spark: SparkSession, folder: str) -> DataFrame:
    """The published fish core (all recipe columns)."""
    return C.collection_tables(spark, folder, "fish").core


def extension_semi_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fish image rows whose specimen is in the published fish core."""
    out = O.extension_semi_join(fish_media(spark, folder), fish_core(spark, folder))
    return out.select("line_no", "occurrenceID", "identifier")


# ---- records -------------------------------------------------------------------

def drop_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """First herbarium line per herbarium number, null numbers as one group."""
    out = O.drop_duplicate_rows(_t(spark, folder).herbarium_export, "HerbariumNumber", "line_no")
    return out.select("HerbariumNumber", "line_no", "Collector")


def group_first_non_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registration number from the first non-null value of each column."""
    out = O.group_first_non_null(_t(spark, folder).cryptogam_export, "registreringsnummer_text", "line_no")
    return out.select("registreringsnummer_text", "lokal", "land", "insamlare", "katalogID")


def ordered_string_agg_job(spark: SparkSession, folder: str) -> DataFrame:
    """All image file names of each catalogue number, in line order."""
    return O.ordered_string_agg(
        _t(spark, folder).zoo_images, "CatalogNumber", "ImageFileName", "line_no", " | ", target="files"
    )


def collapse_synonyms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fossil continuation lines folded into their specimen with taxon remarks."""
    out = O.collapse_synonyms(_t(spark, folder).fossil_export, "CatalogueID", "SpeciesName", "Author", "line_no")
    return out.select("CatalogueID", "Genus", "Collector", "taxonRemarks")


def forward_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue IDs carried down over continuation lines."""
    return O.forward_fill(_t(spark, folder).fossil_export, "CatalogueID", "line_no").select("line_no", "CatalogueID")


# ---- loads and audits ------------------------------------------------------------

def conform_to_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fish core reduced to the stored occurrence table's columns."""
    core = fish_core(spark, folder).select(*C.ZOOLOGY_FIELDS)
    out = conform_to_table(core, _t(spark, folder).occurrence_store)
    return out.select("occurrenceID", "institutionCode", "collectionCode", "catalogNumber", "modified", "eventDate", "country")


def keyed_zoology(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned zoology lines with occurrenceID; a null catalogue number gives a null ID."""
    df = O.clean_whitespace(_t(spark, folder).zoo_export)
    return df.select(
        "collection",
        F.concat(F.lit(C.INSTITUTION + ":"), F.col("collection"), F.lit(":"), F.col("catalogNumber")).alias("occurrenceID"),
    )


def key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys and duplicates of occurrenceID per collection."""
    return O.key_audit(keyed_zoology(spark, folder), "occurrenceID", ["collection"])


def approx_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The key audit with a HyperLogLog estimate of distinct keys."""
    return O.approx_key_audit(keyed_zoology(spark, folder), "occurrenceID", ["collection"])


def approx_value_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values and exact nulls per column of the zoology export."""
    return O.approx_value_profile(_t(spark, folder).zoo_export)


# ---- recipes --------------------------------------------------------------------

def apply_recipe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every collection's core recipe applied to its own export rows (no lookups, no sinks)."""
    parts = [
        apply_recipe(make_inputs(spark, folder, name)["occurrence"], make_config(name)["occurrence"]).select(
            F.lit(name).alias("dataset"), "occurrenceID", "catalogNumber", "eventDate"
        )
        for name, (make_config, make_inputs) in C.FAMILIES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mark_type_specimens(df: DataFrame, column: str, pattern: str, target: str = "isTypeSpecimen") -> DataFrame:
    """A user-defined step: flag rows whose ``column`` matches ``pattern``."""
    return df.withColumn(target, F.coalesce(F.col(column).rlike(pattern), F.lit(False)))


def custom_step_job(spark: SparkSession, folder: str) -> DataFrame:
    """A recipe calling a user's own step by name, with parameters."""
    recipe = {
        "mapping": {"Preservation": "preparations"},
        "transformations": [
            {"function": "clean_whitespace", "params": {}},
            {"function": "mark_type_specimens", "params": {"column": "collection", "pattern": "_types$"}},
        ],
    }
    out = apply_recipe(_t(spark, folder).zoo_export, recipe, custom_steps={"mark_type_specimens": mark_type_specimens})
    return out.select("line_no", "collection", "catalogNumber", "preparations", "isTypeSpecimen")


# ---- reference SQL (DuckDB, tables as views by name) ------------------------------
# Unicode whitespace as one character class, for SQL engines whose \s is ASCII only.
WS_SQL_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _clean_sql(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '{WS_SQL_CLASS}+', ' ', 'g'), '^ | $', '', 'g')"


RENAME_COLUMNS_SQL = """
SELECT line_no, registreringsnummer_text AS catalogNumber, aendrad_datum AS modified, lokal AS locality,
       land AS country, insamlare AS recordedBy, insamlingsaar AS year, insamlingsmaanad AS month,
       insamlingsdag AS day
FROM cryptogam_export
"""

CONSTANT_COLUMNS_SQL = """
SELECT line_no, 'PreservedSpecimen' AS basisOfRecord, 'XNM' AS institutionCode, 'Plantae' AS kingdom, 'S' AS Herbarium
FROM herbarium_export
"""

DROP_COLUMNS_SQL = "SELECT line_no, CatalogueID, Phylum FROM fossil_export"

DROP_UNMAPPED_COLUMNS_SQL = "SELECT line_no, catalogNumber, year, sex FROM zoo_export"

SELECT_OUTPUT_FIELDS_SQL = "SELECT CatalogueID, Genus, Species, Country FROM fossil_export"

DROP_EMPTY_ROWS_SQL = "SELECT line_no, catalogNumber FROM zoo_export WHERE catalogNumber IS NOT NULL AND catalogNumber <> ''"

SELECT_MATCHED_STRING_SQL = "SELECT line_no, Herbarium FROM herbarium_export WHERE regexp_matches(Herbarium, 'Pollen')"

DROP_MATCHED_STRING_SQL = """
SELECT line_no, webbsoekvaeg1 FROM cryptogam_images
WHERE webbsoekvaeg1 IS NULL OR NOT (regexp_matches(webbsoekvaeg1, 'tumme') OR regexp_matches(webbsoekvaeg1, 'stor'))
"""

VALID_MEDIA_ROWS_SQL = f"""
SELECT occurrenceID, identifier FROM (
  SELECT 'XNM:fish:' || coalesce({_clean_sql('CatalogNumber')}, 'nan') AS occurrenceID,
         {_clean_sql('ImageFileName')} AS identifier
  FROM zoo_images WHERE collection = 'fish')
WHERE identifier IS NOT NULL AND identifier <> ''
"""

CLEAN_WHITESPACE_SQL = f"""
SELECT line_no, {_clean_sql('catalogNumber')} AS catalogNumber, {_clean_sql('locality')} AS locality,
       {_clean_sql('recordedBy')} AS recordedBy, {_clean_sql('createdDate')} AS createdDate, exported_at
FROM zoo_export
"""

ADD_PREFIX_SQL = """
SELECT line_no, CASE WHEN ImageFileName <> '' THEN 'https://media.example.org/images?dataset=fish&id=Full_size/' || ImageFileName
                     ELSE ImageFileName END AS ImageFileName
FROM zoo_images
"""

OCCURRENCE_ID_SQL = """
SELECT 'XNM:' || collection || ':' || coalesce(catalogNumber, 'nan') AS occurrenceID, line_no, catalogNumber FROM zoo_export
"""

_WS_OR_NONE = WS_SQL_CLASS + "*"

TRIM_VALUE_SQL = f"""
SELECT line_no,
  regexp_replace(month, '^{_WS_OR_NONE}00+{_WS_OR_NONE}|{_WS_OR_NONE}00+{_WS_OR_NONE}$', '', 'g') AS month,
  regexp_replace(day, '^{_WS_OR_NONE}00+{_WS_OR_NONE}|{_WS_OR_NONE}00+{_WS_OR_NONE}$', '', 'g') AS day,
  regexp_replace(dateIdentified, '^{_WS_OR_NONE}-+{_WS_OR_NONE}|{_WS_OR_NONE}-+{_WS_OR_NONE}$', '', 'g') AS dateIdentified
FROM zoo_export
"""

REPLACE_VALUES_SQL = """
SELECT line_no,
  CASE WHEN country IS NULL OR country IN ('UNKNOWN COUNTRY', 'UNDETERMINED COUNTRY', 'UNKNOWN', 'Unkown', 'Unknown', 'N/A')
       THEN '' ELSE country END AS country,
  CASE WHEN stateProvince IS NULL OR stateProvince IN ('UNKNOWN', 'Unkown', 'Unknown', 'N/A') THEN '' ELSE stateProvince END
    AS stateProvince,
  CASE WHEN waterBody IS NULL OR waterBody IN ('UNKNOWN', 'Unkown', 'Unknown', 'N/A') THEN '' ELSE waterBody END AS waterBody
FROM zoo_export
"""

_NULL_WORDS = "('None', 'none', 'NaN', 'nan', 'null', 'NULL', 'Null')"

NORMALIZE_NULLS_SQL = f"""
SELECT line_no,
  CASE WHEN catalogNumber IS NULL OR catalogNumber IN {_NULL_WORDS} THEN '' ELSE catalogNumber END AS catalogNumber,
  CASE WHEN country IS NULL OR country IN {_NULL_WORDS} THEN '' ELSE country END AS country,
  CASE WHEN sex IS NULL OR sex IN {_NULL_WORDS} THEN '' ELSE sex END AS sex,
  CASE WHEN individualCount IS NULL OR individualCount IN {_NULL_WORDS} THEN '' ELSE individualCount END AS individualCount
FROM zoo_export
"""

MOVE_ENTITIES_SQL = """
SELECT line_no,
  CASE WHEN Country IN ('Greenland', 'Iceland') THEN '' ELSE Country END AS Country,
  CASE WHEN Country IN ('Greenland', 'Iceland') THEN Country ELSE RegionState END AS RegionState
FROM fossil_export
"""

MOVE_CONTINENTS_SQL = """
SELECT line_no,
  CASE WHEN Country IN ('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
       THEN '' ELSE Country END AS Country,
  CASE WHEN Country IN ('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
       THEN Country END AS continent
FROM fossil_export
"""

MOVE_OCEANS_SQL = """
SELECT line_no,
  CASE WHEN Country IN ('Pacific Ocean', 'Atlantic Ocean', 'Indian Ocean', 'Arctic Ocean', 'Southern Ocean')
       THEN '' ELSE Country END AS Country,
  CASE WHEN Country IN ('Pacific Ocean', 'Atlantic Ocean', 'Indian Ocean', 'Arctic Ocean', 'Southern Ocean')
       THEN Country END AS waterBody
FROM fossil_export
"""

FOSSIL_FIELDS_SQL = """
SELECT line_no, LocalityName || ' - ' || SiteName AS locality,
  CASE WHEN CollMonth IS NULL THEN '' WHEN length(CollMonth) = 1 THEN '0' || CollMonth ELSE CollMonth END AS month,
  CASE WHEN CollDay IS NULL THEN '' WHEN length(CollDay) = 1 THEN '0' || CollDay ELSE CollDay END AS day,
  DateStamp AS createdDate
FROM fossil_export
"""


def _part_sql(col: str) -> str:
    return f"regexp_replace(regexp_replace(coalesce({col}, ''), '\\.0$', ''), '^{WS_SQL_CLASS}+|{WS_SQL_CLASS}+$', '', 'g')"


def _pad_sql(part: str) -> str:
    return f"(CASE WHEN length({part}) = 1 THEN '0' || {part} ELSE {part} END)"


PARTIAL_DATE_SQL = f"""
WITH p AS (SELECT line_no, {_part_sql('year')} AS y, {_part_sql('month')} AS m, {_part_sql('day')} AS d FROM zoo_export)
SELECT line_no,
  CASE WHEN y <> '' AND m <> '' AND d <> '' THEN y || '-' || {_pad_sql('m')} || '-' || {_pad_sql('d')}
       WHEN y <> '' AND m <> '' THEN y || '-' || {_pad_sql('m')}
       WHEN y <> '' THEN y ELSE '' END AS eventDate
FROM p
"""


def _dms_sql(d: str, m: str, s: str, h: str) -> str:
    return f"concat_ws(' ', {d} || '°', {m} || '''', {s} || '''''', nullif({h}, ''))"


DMS_COORDINATES_SQL = f"""
SELECT line_no,
  {_dms_sql('latitud_grader', 'latitud_minuter', 'latitud_sekuder', 'latitud_riktning')} AS verbatimLatitude,
  {_dms_sql('longitud_grader', 'longitud_minuter', 'longitud_sekunder', 'longitud_riktning')} AS verbatimLongitude
FROM herbarium_export
"""

SPLIT_AND_EXPLODE_SQL = f"""
WITH parts AS (SELECT line_no, string_split(AssociatedMedia, '/') AS arr FROM fossil_export WHERE AssociatedMedia IS NOT NULL)
SELECT line_no, CAST(generate_subscripts(arr, 1) AS BIGINT) AS pos,
       regexp_replace(unnest(arr), '^{WS_SQL_CLASS}+|{WS_SQL_CLASS}+$', '', 'g') AS media
FROM parts
UNION ALL
SELECT line_no, 1 AS pos, NULL AS media FROM fossil_export WHERE AssociatedMedia IS NULL
"""

LOOKUP_JOIN_SQL = """
SELECT c.line_no, c.katalogID, c.collection AS collection_x, t.collection AS collection_y, t.katalognamnsID
FROM cryptogam_export c LEFT JOIN taxon_catalogue t ON c.katalogID IS NOT DISTINCT FROM t.katalogID
"""

CHAINED_LOOKUP_JOIN_SQL = """
SELECT c.line_no, c.katalogID, t.katalognamnsID, n.namnID, n.namn
FROM cryptogam_export c
LEFT JOIN taxon_catalogue t ON c.katalogID IS NOT DISTINCT FROM t.katalogID
LEFT JOIN taxon_names n ON t.katalognamnsID IS NOT DISTINCT FROM n.namnID
"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT HerbariumNumber, line_no, Collector FROM (
  SELECT *, row_number() OVER (PARTITION BY HerbariumNumber ORDER BY line_no) AS rn FROM herbarium_export)
WHERE rn = 1
"""

GROUP_FIRST_NON_NULL_SQL = """
SELECT registreringsnummer_text,
  arg_min(lokal, line_no) FILTER (WHERE lokal IS NOT NULL) AS lokal,
  arg_min(land, line_no) FILTER (WHERE land IS NOT NULL) AS land,
  arg_min(insamlare, line_no) FILTER (WHERE insamlare IS NOT NULL) AS insamlare,
  arg_min(katalogID, line_no) FILTER (WHERE katalogID IS NOT NULL) AS katalogID
FROM cryptogam_export WHERE registreringsnummer_text IS NOT NULL
GROUP BY registreringsnummer_text
"""

ORDERED_STRING_AGG_SQL = """
SELECT CatalogNumber, coalesce(string_agg(ImageFileName, ' | ' ORDER BY line_no, ImageFileName), '') AS files
FROM zoo_images WHERE CatalogNumber IS NOT NULL GROUP BY CatalogNumber
"""

FORWARD_FILL_SQL = """
SELECT line_no, last_value(CatalogueID IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS CatalogueID
FROM fossil_export
"""

COLLAPSE_SYNONYMS_SQL = """
WITH filled AS (
  SELECT *, last_value(CatalogueID IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS key
  FROM fossil_export),
lines AS (
  SELECT key, line_no, Genus, Collector,
         regexp_replace(coalesce(SpeciesName, '') || ', ' || coalesce(Author, ''), '^[, ]+|[, ]+$', '', 'g') AS remark
  FROM filled WHERE key IS NOT NULL)
SELECT key AS CatalogueID,
  arg_min(Genus, line_no) FILTER (WHERE Genus IS NOT NULL) AS Genus,
  arg_min(Collector, line_no) FILTER (WHERE Collector IS NOT NULL) AS Collector,
  string_agg(remark, ' | ' ORDER BY line_no) AS taxonRemarks
FROM lines GROUP BY key
"""

KEY_AUDIT_SQL = f"""
WITH k AS (SELECT collection, 'XNM:' || collection || ':' || {_clean_sql('catalogNumber')} AS id FROM zoo_export)
SELECT collection, count(*) AS total_rows, count(DISTINCT id) AS distinct_keys,
  count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS rows_after_dedup,
  count(*) - count(DISTINCT id) AS duplicates, bool_or(id IS NULL) AS has_null_key
FROM k GROUP BY collection
"""


def _timestamp_sql(col: str) -> str:
    """SQL form of the timestamp normaliser: strict shapes, real calendar dates, UTC output."""
    ws = WS_SQL_CLASS
    t = f"regexp_replace(regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g'), '[\\x{{a0}}\\x{{200b}}\\x{{feff}}]', '', 'g')"
    shape = r"^\d{4}(-\d{1,2}(-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?)?)?)?$"
    date_text = (
        rf"regexp_extract({t}, '^(\d{{4}})', 1) || '-' || lpad(coalesce(nullif(regexp_extract({t}, '^\d{{4}}-(\d{{1,2}})', 1), ''), '1'), 2, '0')"
        rf" || '-' || lpad(coalesce(nullif(regexp_extract({t}, '^\d{{4}}-\d{{1,2}}-(\d{{1,2}})', 1), ''), '1'), 2, '0')"
    )
    offset = rf"regexp_replace(CASE WHEN regexp_matches({t}, '(Z|[+-]\d{{2}}:?\d{{2}})$') THEN {t} ELSE {t} || '+00:00' END, 'Z$', '+00:00')"
    formats = (
        "['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z',"
        " '%Y-%m-%d%z', '%Y-%m%z', '%Y%z']"
    )
    # Fractions longer than microseconds are cut to six digits before parsing.
    trimmed = rf"regexp_replace({offset}, '\.(\d{{6}})\d+', '.\1')"
    parsed = f"try_strptime({trimmed}, {formats})"
    ok = f"regexp_matches({t}, '{shape}') AND TRY_CAST({date_text} AS DATE) IS NOT NULL AND {parsed} IS NOT NULL"
    return (
        f"(CASE WHEN {col} IS NULL OR regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g') = '' THEN ''"
        f" WHEN {ok} THEN strftime(timezone('UTC', {parsed}), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"
        f" ELSE {col} END)"
    )


NORMALIZE_TIMESTAMP_SQL = f"SELECT line_no, {_timestamp_sql('createdDate')} AS createdDate FROM zoo_export"

_NULL_WORD_LIST = "('None', 'none', 'NaN', 'nan', 'null', 'NULL', 'Null')"


def nz(x: str) -> str:
    """SQL of the output clean-up: null and null-like words become ''."""
    return f"(CASE WHEN ({x}) IS NULL OR ({x}) IN {_NULL_WORD_LIST} THEN '' ELSE ({x}) END)"


def trim_runs(x: str, token_body: str) -> str:
    """SQL of token stripping at both ends, with adjacent whitespace."""
    ws = WS_SQL_CLASS + "*"
    return f"regexp_replace({x}, '^{ws}{token_body}{ws}|{ws}{token_body}{ws}$', '', 'g')"


def event_date(y: str, m: str, d: str) -> str:
    """SQL of the partial date from year, month and day text."""
    py, pm, pd = _part_sql(y), _part_sql(m), _part_sql(d)
    return (
        f"(CASE WHEN {py} <> '' AND {pm} <> '' AND {pd} <> '' THEN {py} || '-' || {_pad_sql(pm)} || '-' || {_pad_sql(pd)}"
        f" WHEN {py} <> '' AND {pm} <> '' THEN {py} || '-' || {_pad_sql(pm)}"
        f" WHEN {py} <> '' THEN {py} ELSE '' END)"
    )


def _place_sql(x: str, extra: tuple[str, ...] = ()) -> str:
    words = ", ".join(f"'{w}'" for w in extra + C.PLACE_PLACEHOLDERS)
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({words}) THEN '' ELSE {x} END)"


def zoology_core_sql(collections=C.ZOOLOGY, keep: str = "") -> str:
    """SQL of the published zoology core of ``collections``.

    ``keep`` lists extra source columns (comma-separated, e.g. "line_no, ") put
    first in the output.
    """
    names = ", ".join(f"'{c}'" for c in collections)
    return f"""
WITH c AS (
  SELECT *, {_clean_sql('catalogNumber')} AS cat, {_clean_sql('year')} AS y,
         {trim_runs(_clean_sql('month'), '00+')} AS m, {trim_runs(_clean_sql('day'), '00+')} AS d,
         {_clean_sql('createdDate')} AS cmodified, {_clean_sql('country')} AS ccountry,
         {_clean_sql('stateProvince')} AS csp, {_clean_sql('waterBody')} AS cwb, {_clean_sql('recordedBy')} AS crb
  FROM zoo_export WHERE collection IN ({names}))
SELECT {keep}{nz("'XNM:' || collection || ':' || cat")} AS occurrenceID, 'XNM' AS institutionCode,
       {nz('collection')} AS collectionCode, {nz('cat')} AS catalogNumber, {nz(event_date('y', 'm', 'd'))} AS eventDate,
       {nz('cmodified')} AS modified, {nz(_place_sql('ccountry', C.COUNTRY_PLACEHOLDERS))} AS country,
       {nz(_place_sql('csp'))} AS stateProvince, {nz(trim_runs(_place_sql('cwb'), ':+'))} AS waterBody,
       {nz('crb')} AS recordedBy
FROM c WHERE cat IS NOT NULL AND cat <> ''
"""


def _fish_media_sql() -> str:
    return f"""SELECT line_no, 'XNM:fish:' || coalesce({_clean_sql('CatalogNumber')}, 'nan') AS occurrenceID,
       {_clean_sql('ImageFileName')} AS identifier
FROM zoo_images WHERE collection = 'fish'"""


EXTENSION_SEMI_JOIN_SQL = f"""
SELECT * FROM ({_fish_media_sql()}) m
WHERE m.occurrenceID IN (SELECT occurrenceID FROM ({zoology_core_sql(('fish',))}))
"""

CONFORM_TO_TABLE_SQL = f"""
SELECT occurrenceID, institutionCode, collectionCode, catalogNumber, modified, eventDate, country
FROM ({zoology_core_sql(('fish',))})
"""

EMPTY_EXTENSION_SCHEMA_SQL = """
SELECT CAST(NULL AS VARCHAR) AS occurrenceID, CAST(NULL AS VARCHAR) AS identifier, CAST(NULL AS VARCHAR) AS creator,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS license
WHERE false
"""
