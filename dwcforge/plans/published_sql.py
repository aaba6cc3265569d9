"""Reference SQL (DuckDB, tables as views by name) of the published cores.

One builder per collection family, following the family's recipe in
``collections.py``: these state in SQL what each publishing run must return,
and ``PUBLISH_ALL_COLLECTIONS_SQL`` states the union that
``reports.publish_all_collections_job`` writes. Fuzzy labels are not stated
here; the bird and mammal core below leaves the sex and life-stage columns out.
"""

from __future__ import annotations

from .jobs import _clean_sql, _timestamp_sql, event_date, nz, trim_runs, zoology_core_sql

_CONTINENTS = "('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')"
_OCEANS = "('Pacific Ocean', 'Atlantic Ocean', 'Indian Ocean', 'Arctic Ocean', 'Southern Ocean')"


def _pad_or_empty(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN '' WHEN length({x}) = 1 THEN '0' || {x} ELSE {x} END)"


def _fossil_lines(collection: str) -> str:
    cols = ["CatalogueID", "DateStamp", "CollYear", "CollMonth", "CollDay", "LocalityName", "SiteName", "Country",
            "SpeciesName", "Author"]
    cleaned = ", ".join(f"{_clean_sql(c)} AS {c}" for c in cols)
    return f"SELECT line_no, {cleaned} FROM fossil_export WHERE collection = '{collection}'"


def _fossil_fields(src: str) -> str:
    return f"""
SELECT *, CASE WHEN Country IN {_CONTINENTS} OR Country IN {_OCEANS} THEN '' ELSE Country END AS out_country,
       CASE WHEN Country IN {_CONTINENTS} THEN Country END AS out_continent,
       CASE WHEN Country IN {_OCEANS} THEN Country END AS out_water,
       LocalityName || ' - ' || SiteName AS locality,
       {_pad_or_empty('CollMonth')} AS month, {_pad_or_empty('CollDay')} AS day,
       DateStamp AS modified, {_timestamp_sql('DateStamp')} AS createdDate
FROM ({src})"""


PUBLISH_FOSSIL_PLANTS_SQL = f"""
WITH f AS ({_fossil_fields(_fossil_lines('plants'))}),
k AS (SELECT *, row_number() OVER (PARTITION BY CatalogueID ORDER BY line_no) AS rn FROM f
      WHERE CatalogueID IS NOT NULL AND CatalogueID <> '')
SELECT {nz("'XNM:PALB:' || CatalogueID")} AS occurrenceID, {nz('CatalogueID')} AS catalogNumber, {nz('out_country')} AS country,
       {nz('out_continent')} AS continent, {nz('out_water')} AS waterBody, {nz('locality')} AS locality,
       {nz(event_date('CollYear', 'month', 'day'))} AS eventDate, {nz('modified')} AS modified, {nz('createdDate')} AS createdDate
FROM k WHERE rn = 1
"""


def _first(col: str) -> str:
    return f"arg_min({col}, line_no) FILTER (WHERE {col} IS NOT NULL)"


_FOLDED = ["DateStamp", "CollYear", "CollMonth", "CollDay", "LocalityName", "SiteName", "Country"]

PUBLISH_FOSSIL_ANIMALS_SQL = f"""
WITH lines AS (
  SELECT l.*, last_value(e.CatalogueID IGNORE NULLS) OVER (ORDER BY l.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw
  FROM ({_fossil_lines('animals')}) l JOIN fossil_export e ON e.line_no = l.line_no AND e.collection = 'animals'),
folded AS (
  SELECT raw, min(line_no) AS line_no, {', '.join(f'{_first(c)} AS {c}' for c in _FOLDED)},
         string_agg(regexp_replace(coalesce(SpeciesName, '') || ', ' || coalesce(Author, ''), '^[, ]+|[, ]+$', '', 'g'),
                    ' | ' ORDER BY line_no) AS taxonRemarks
  FROM lines WHERE raw IS NOT NULL GROUP BY raw),
f AS ({_fossil_fields(f"SELECT *, {_clean_sql('raw')} AS key FROM folded")}),
k AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_no) AS rn FROM f WHERE key <> '')
SELECT {nz("'XNM:PAL:' || key")} AS occurrenceID, {nz('key')} AS catalogNumber, {nz('taxonRemarks')} AS taxonRemarks,
       {nz('out_country')} AS country, {nz('out_continent')} AS continent, {nz('out_water')} AS waterBody, {nz('locality')} AS locality,
       {nz(event_date('CollYear', 'month', 'day'))} AS eventDate, {nz('modified')} AS modified, {nz('createdDate')} AS createdDate
FROM k WHERE rn = 1
"""


def _herbarium(prefix: str, keep_pollen: bool) -> str:
    herb = _clean_sql("Herbarium")
    cond = f"regexp_matches({herb}, 'Pollensamlingen')" if keep_pollen else \
        f"({herb} IS NULL OR NOT regexp_matches({herb}, 'Pollensamlingen'))"

    def dms(d, m, s, h):
        return f"concat_ws(' ', {_clean_sql(d)} || '°', {_clean_sql(m)} || '''', {_clean_sql(s)} || '''''', nullif({_clean_sql(h)}, ''))"

    return f"""
WITH h AS (
  SELECT *, {_clean_sql('HerbariumNumber')} AS cat FROM herbarium_export WHERE {cond})
SELECT {nz(f"'XNM:{prefix}:' || cat")} AS occurrenceID, {nz('cat')} AS catalogNumber,
       {nz(dms('latitud_grader', 'latitud_minuter', 'latitud_sekuder', 'latitud_riktning'))} AS verbatimLatitude,
       {nz(dms('longitud_grader', 'longitud_minuter', 'longitud_sekunder', 'longitud_riktning'))} AS verbatimLongitude,
       {nz(event_date(_clean_sql('startaar'), _clean_sql('startmaanad'), _clean_sql('startdag')))} AS eventDate,
       {nz('t.slaekte_plus_art')} AS scientificName
FROM h LEFT JOIN taxon_catalogue t ON h.art_id IS NOT DISTINCT FROM t.art_id
WHERE cat IS NOT NULL AND cat <> ''
"""


PUBLISH_HERBARIUM_SQL = _herbarium("vascular", keep_pollen=False)
PUBLISH_POLLEN_SQL = _herbarium("pollen", keep_pollen=True)

def cryptogam_core_sql(collections=("algae", "fungi", "mosses"), keep: str = "") -> str:
    """SQL of the published cryptogam core of ``collections``."""
    names = ", ".join(f"'{c}'" for c in collections)
    return f"""
WITH c AS (
  SELECT collection, katalogID, {_clean_sql('registreringsnummer_text')} AS cat, {_clean_sql('land')} AS country,
         {_clean_sql('lokal')} AS locality, {_clean_sql('insamlare')} AS recordedBy,
         {_clean_sql('insamlingsaar')} AS y, {_clean_sql('insamlingsmaanad')} AS m, {_clean_sql('insamlingsdag')} AS d,
         {_clean_sql('aendrad_datum')} AS modified
  FROM cryptogam_export WHERE collection IN ({names}))
SELECT {keep}{nz("'XNM:' || c.collection || ':' || cat")} AS occurrenceID, {nz('cat')} AS catalogNumber, {nz('country')} AS country,
       {nz('locality')} AS locality, {nz('recordedBy')} AS recordedBy, {nz(event_date('y', 'm', 'd'))} AS eventDate,
       {nz(_timestamp_sql('modified'))} AS modified, {nz('n.namn')} AS scientificName,
       {nz('n.auktor')} AS scientificNameAuthorship
FROM c
LEFT JOIN taxon_catalogue t ON c.katalogID IS NOT DISTINCT FROM t.katalogID
LEFT JOIN taxon_names n ON t.katalognamnsID IS NOT DISTINCT FROM n.namnID
WHERE cat IS NOT NULL AND cat <> ''
"""


PUBLISH_CRYPTOGAMS_SQL = cryptogam_core_sql()
PUBLISH_ALGAE_SQL = cryptogam_core_sql(("algae",))


def birds_mammals_core_sql(keep: str = "") -> str:
    """SQL of the bird and mammal core without the vocabulary labels."""
    return f"""
WITH c AS (
  SELECT line_no, collection, catalogNumber AS raw, {_clean_sql('catalogNumber')} AS cat, {_clean_sql('year')} AS y,
         {trim_runs(_clean_sql('month'), '00+')} AS m, {trim_runs(_clean_sql('day'), '00+')} AS d,
         {_clean_sql('createdDate')} AS cm, {_clean_sql('sex')} AS sx, {_clean_sql('lifeStage')} AS ls
  FROM zoo_export WHERE collection IN ('birds', 'mammals')),
f AS (SELECT *, 'XNM:' || collection || ':' || coalesce(cat, 'nan') AS id FROM c
      WHERE (collection = 'birds' AND raw IS NOT NULL AND raw <> '') OR (collection = 'mammals' AND cat IS NOT NULL AND cat <> '')),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn FROM f)
SELECT {keep}{nz('id')} AS occurrenceID, {nz('cat')} AS catalogNumber, sx, ls,
       {nz(event_date('y', 'm', 'd'))} AS eventDate,
       {nz(f"CASE WHEN collection = 'birds' THEN {_timestamp_sql(trim_runs(trim_runs('cm', '00+'), '-+'))} ELSE {_timestamp_sql('cm')} END")} AS modified
FROM k WHERE rn = 1
"""


def _project(sql: str, collection: str) -> str:
    return f"SELECT {collection} AS collection, occurrenceID, catalogNumber, eventDate FROM ({sql})"


PUBLISH_ALL_COLLECTIONS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT collection, occurrenceID, catalogNumber, eventDate FROM ({zoology_core_sql(keep='collection, ')})",
        f"SELECT collection, occurrenceID, catalogNumber, eventDate FROM ({birds_mammals_core_sql(keep='collection, ')})",
        _project(PUBLISH_FOSSIL_ANIMALS_SQL, "'animals'"),
        _project(PUBLISH_FOSSIL_PLANTS_SQL, "'plants'"),
        f"SELECT collection, occurrenceID, catalogNumber, eventDate FROM ({cryptogam_core_sql(keep='c.collection AS collection, ')})",
        _project(PUBLISH_HERBARIUM_SQL, "'vascular'"),
        _project(PUBLISH_POLLEN_SQL, "'pollen'"),
    ]
)
