"""Cross-collection tables for curators: records held back, taxa by country, collectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import operators as O
from ..functions.text import READ_NULL_TOKENS
from ..session import work_folder
from ..sources import Tables
from .collections import COUNTRY_PLACEHOLDERS, PLACE_PLACEHOLDERS
from .reports import all_collections_core


def with_issues(rows: DataFrame) -> DataFrame:
    """Add ``issues``, comma-joined: no_number, repeated_id, no_date, bad_date; '' if none.

    Every row of a repeated occurrenceID has the issue. Repeated ids are counted
    by aggregation and joined back, so a very common id is no window in one task.
    """
    repeated = (
        rows.groupBy(F.coalesce("occurrenceID", F.lit("")).alias("id")).count().filter("count > 1").select("id")
    )
    joined = rows.join(repeated, F.coalesce("occurrenceID", F.lit("")) == F.col("id"), "left")
    date = F.coalesce("eventDate", F.lit(""))
    whole_date = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    known = date.rlike(r"^[0-9]{4}(-(0[1-9]|1[0-2]))?\z") | whole_date
    issues = F.concat_ws(
        ",",
        F.when(F.coalesce("catalogNumber", F.lit("")).rlike(r"^\s*\z"), "no_number"),
        F.when(F.col("id").isNotNull(), "repeated_id"),
        F.when(date == "", "no_date").when(~known, "bad_date"),
    )
    return joined.withColumn("issues", issues).drop("id")


def quarantine_bad_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Split all published occurrences into a clean table and a quarantine; return the latter.

    Aggregators reject whole deliveries for a few bad rows, so these wait for a
    curator while the rest is sent.
    """
    root = work_folder(spark, "quarantine")
    all_collections_core(spark, folder).write.parquet(f"{root}/published")
    judged = with_issues(spark.read.parquet(f"{root}/published"))
    judged.filter("issues = ''").drop("issues").write.parquet(f"{root}/clean")
    judged.filter("issues <> ''").write.parquet(f"{root}/quarantined")
    return spark.read.parquet(f"{root}/quarantined")


def _year(column: str) -> Column:
    """A four-digit year, also written as '1987.0'; anything else is null."""
    year = F.regexp_replace(column, r"\.0\z", "")
    return F.when(year.rlike(r"^[0-9]{4}\z"), year).cast("int")


def species_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa by country over zoology, herbarium and cryptogams, with specimens and years."""
    t = Tables(spark, folder)
    zoology = t.zoo_export.select(
        "collection", F.col("catalogNumber").alias("number"), "scientificName", "country", "year"
    )
    herbarium = t.herbarium_export.join(t.taxon_catalogue.select("art_id", "slaekte_plus_art"), "art_id").select(
        F.lit("herbarium"), "HerbariumNumber", "slaekte_plus_art", "Country", "startaar"
    )
    names = t.taxon_catalogue.select("katalogID", "katalognamnsID").join(
        t.taxon_names.select("namnID", "namn"), F.col("katalognamnsID") == F.col("namnID")
    )
    cryptogams = t.cryptogam_export.join(names, "katalogID").select(
        "collection", "registreringsnummer_text", "namn", "land", "insamlingsaar"
    )
    lines = O.normalize_nulls(O.clean_whitespace(zoology.union(herbarium).union(cryptogams)))
    lines = O.replace_values(lines, ["country"], [*COUNTRY_PLACEHOLDERS, *PLACE_PLACEHOLDERS], "")
    return (
        lines.filter("scientificName <> '' and number <> ''")
        .groupBy("scientificName", "country", "collection")
        .agg(
            F.count_distinct("number").alias("specimens"),
            F.min(_year("year")).alias("first_year"), F.max(_year("year")).alias("last_year"),
        )
        .groupBy("scientificName", "country")
        .agg(
            F.sum("specimens").alias("specimens"), F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def collectors(lines: DataFrame) -> DataFrame:
    """Collectors named in lines of (source, line_no, names, year), by surname and initial.

    '&' parts persons. 'Berg, Ada' has the surname first; otherwise it is the last word.
    """
    cleaned = O.clean_whitespace(lines, ["names", "year"]).filter(~F.col("names").isin(*READ_NULL_TOKENS, ""))
    persons = cleaned.select("source", "line_no", _year("year").alias("year"), F.explode(F.split("names", "&")).alias("person"))
    person = F.trim("person")
    comma = F.instr(person, ",")
    surname = F.when(comma > 0, F.trim(F.substring_index(person, ",", 1))).otherwise(F.substring_index(person, " ", -1))
    given = F.when(comma > 0, F.trim(F.expr("substring(trim(person), instr(trim(person), ',') + 1)"))).otherwise(
        F.when(F.instr(person, " ") > 0, person).otherwise("")
    )
    return (
        persons.select(
            F.lower(surname).alias("surname"), F.lower(F.substring(given, 1, 1)).alias("initial"),
            person.alias("spelling"), F.struct("source", "line_no").alias("line"), "year",
        )
        .filter("surname <> ''")
        .groupBy("surname", "initial")
        .agg(
            F.count_distinct("spelling").alias("spellings"), F.count_distinct("line").alias("lines"),
            F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        )
    )


def collector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the collectors of all collections, spellings of a name brought together."""
    t = Tables(spark, folder)
    sources = {
        "zoology": t.zoo_export.select("line_no", "recordedBy", "year"),
        "herbarium": t.herbarium_export.select("line_no", "Collector", "startaar"),
        "cryptogams": t.cryptogam_export.select("line_no", "insamlare", "insamlingsaar"),
        "fossils": t.fossil_export.select("line_no", "Collector", "CollYear"),
    }
    lines = None
    for source, table in sources.items():
        part = table.toDF("line_no", "names", "year").withColumn("source", F.lit(source))
        lines = part if lines is None else lines.union(part)
    return collectors(lines)


#: Degrees, minutes, seconds (with one mark, two or none) and direction; text after it is ignored.
_DMS = r"^([0-9]+)°([0-9]*)'([0-9]*)'{0,2}(\p{L})"


def decimal_degrees(degrees: Column, minutes: Column, seconds: Column, direction: Column, latitude: bool) -> Column:
    """Signed degrees of a coordinate's parts, or null if a part is missing, odd or out of range.

    Blank minutes and seconds are 0; the Swedish Ö (öst) means east.
    """

    def number(part: Column, most: int) -> Column:
        value = F.when(part.rlike(r"^[0-9]+\z"), part.try_cast("double"))
        return F.when(value <= most, value)

    zero = F.lit("0")
    small = [number(F.when(F.coalesce(p, F.lit("")) == "", zero).otherwise(p), 59) for p in (minutes, seconds)]
    size = number(degrees, 180) + small[0] / 60 + small[1] / 3600
    positive, negative, limit = (["N"], "S", 90) if latitude else (["E", "Ö"], "W", 180)
    signed = F.when(direction.isin(positive), size).when(direction == negative, -size)
    return F.when(F.abs(signed) <= limit, signed)


def specimen_map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Herbarium and fossil specimens per one-degree cell; null cells hold unusable coordinates."""
    t = Tables(spark, folder)
    sheets, fossils = O.clean_whitespace(t.herbarium_export), O.clean_whitespace(t.fossil_export)
    pollen = F.coalesce(F.col("Herbarium").contains("Pollensamlingen"), F.lit(False))
    columns = {
        True: ["latitud_grader", "latitud_minuter", "latitud_sekuder", "latitud_riktning"],
        False: ["longitud_grader", "longitud_minuter", "longitud_sekunder", "longitud_riktning"],
    }
    plants = sheets.select(
        F.when(pollen, "pollen").otherwise("vascular").alias("collection"), F.col("HerbariumNumber").alias("number"),
        *[decimal_degrees(*map(F.col, own), latitude).alias(n) for n, (latitude, own) in zip(("lat", "lon"), columns.items())],
    )
    animals = fossils.select(
        "collection", F.col("CatalogueID").alias("number"),
        *[
            decimal_degrees(*[F.regexp_extract(c, _DMS, i) for i in range(1, 5)], latitude).alias(n)
            for n, c, latitude in (("lat", "Latitude", True), ("lon", "Longitude", False))
        ],
    )
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return (
        plants.union(animals).filter("number <> ''")
        .select(
            "collection", "number",
            *[F.when(placed, F.floor(c)).cast("int").alias(f"cell_{c}") for c in ("lat", "lon")],
        )
        .groupBy("collection", "cell_lat", "cell_lon").agg(F.count_distinct("number").alias("specimens"))
    )
