"""Personal data in text, by weak supervision in Spark's own functions.

Patterns find candidates. Three labelers vote on each (its format, a gazetteer
and the words before it), expectation-maximisation estimates how far each can be
trusted without any labelled text, and a naive Bayes classifier trained on the
outcome scores every span. Spans of the four plain kinds are always reported;
national phone numbers, which look like many other numbers, only if the
classifier believes them.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import quoted, without

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "national")
ALWAYS = 4
MIN_SCORE = 0.5

# Possessive quantifiers and look-behinds keep each pattern linear in long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?+){16})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "national": r"(?<![0-9+().-])(?<![0-9+] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9.-])",
}
#: A text without this sign has no match.
NEEDED = {"email": "@", "phone": "+"}
VALID = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> length(ltrim('0', p)) <= 3 and cast(right(p, 3) as int) <= 255)",
    "card": "length(regexp_replace(x.value, '[^0-9]', '')) between 16 and 19 and luhn_check(regexp_replace(x.value, '[^0-9]', ''))",
    "phone": "length(regexp_replace(x.value, '[^0-9]', '')) between 8 and 15",
    "national": "length(regexp_replace(x.value, '[^0-9]', '')) between 8 and 12",
}

# Votes: 1 for personal data, -1 against, 0 for no opinion.
FORMAT = {
    "email": r"if(x.value rlike '[.][A-Za-z]{2,}$', 1, -1)",
    "ip": r"if(x.value rlike '(^|[.])0[0-9]', -1, 1)",
    "card": r"if(x.value rlike '^[0-9]{4}([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}$', 1, 0)",
    "phone": r"if(length(regexp_replace(x.value, '[^0-9]', '')) >= 10, 1, 0)",
    "national": r"if(x.value rlike '^([(]|0)', 1, -1)",
}
GAZETTEER = {
    # Domains set aside for examples, and large mail providers.
    "email": r"case when x.value rlike '(?i)@(gmail|outlook|hotmail|yahoo|icloud|proton|gmx|web)[.]' then 1"
    r" when x.value rlike '(?i)[@.](example|invalid|test|localhost)([.](com|org|net))?$' then -1 else 0 end",
    # Private, local and reserved ranges.
    "ip": r"if(x.value rlike '^(0|10|127|169[.]254|192[.]168|172[.](1[6-9]|2[0-9]|3[01])|22[4-9]|2[345][0-9])[.]', -1, 1)",
    # Number ranges of card issuers.
    "card": r"if(x.value rlike '^(4|5[1-5]|2[2-7]|3[47]|35|6011|65|62)', 1, -1)",
    # Country calling codes.
    "phone": r"if(x.value rlike '^[+](1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69][0-9]|3[578][0-9]|42[013]|50[0-9]|59[0-9]|67[0-9]|68[0-9]|85[0-9]|88[06]|9[679][0-9])', 1, -1)",
    "national": r"if(x.value rlike '^[(]?(0[1-9]|[2-9][0-9]{2}[) -])', 1, 0)",
}
CUES = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|host|server|address|client|login",
    "card": "card|visa|credit|karte|carte|tarjeta|pay",
    "phone": "phone|tel|call|fax|mobile|contact|ruf",
    "national": "phone|tel|call|fax|mobile|contact|ruf",
}
AGAINST = "version|release|section|isbn|issn|order|invoice|part|serial|page"

_FEATURES = ("format", "gazetteer", "context", "edge", "size")


def _spans(text: str, kind: str) -> str:
    """SQL for the valid matches of a kind: start, end, value and the text before."""
    pattern = PATTERNS[kind].replace("\\", "\\\\")
    marked = f"regexp_replace(translate({text}, '\\u0001', '\\u0002'), '{pattern}', '\\u0001$0\\u0001')"
    empty = "cast(array() as array<struct<start: int, end: int, value: string, before: string>>)"
    # Odd pieces are matches; lengths add up to their places. The one-element
    # array names the pieces, so that they are made once.
    found = f"""
        transform(array(split({marked}, '\\u0001', -1)), pieces -> if(size(pieces) < 2, {empty}, aggregate(
          sequence(1, size(pieces) div 2),
          named_struct('at', 0, 'spans', {empty}),
          (done, i) -> named_struct(
            'at', done.at + length(pieces[2 * i - 2]) + length(pieces[2 * i - 1]),
            'spans', array_append(done.spans, named_struct(
              'start', done.at + length(pieces[2 * i - 2]),
              'end', done.at + length(pieces[2 * i - 2]) + length(pieces[2 * i - 1]),
              'value', pieces[2 * i - 1], 'before', right(pieces[2 * i - 2], 24)))),
          done -> done.spans)))[0]"""
    if kind in NEEDED:
        found = f"if(contains({text}, '{NEEDED[kind]}'), {found}, {empty})"
    number = KINDS.index(kind)
    return f"""
        transform(filter({found}, x -> {VALID[kind]}), x -> named_struct(
          'kind', {number}, 'start', x.start, 'end', x.end,
          'format', {FORMAT[kind]}, 'gazetteer', {GAZETTEER[kind]},
          'context', case when lower(x.before) rlike '{CUES[kind]}' then 1 when lower(x.before) rlike '{AGAINST}' then -1 else 0 end,
          'edge', case when x.before = '' then 0 when x.before rlike '[\\\\p{{L}}\\\\p{{N}}]$' then 1 when x.before rlike '\\\\s$' then 2 else 3 end,
          'size', least(length(x.value) div 8, 4)))"""


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the candidates of each text; those of the last kind overlap no other."""
    whole = f"coalesce({quoted(text)}, '')"
    plain = ", ".join(_spans(whole, k) for k in KINDS[:ALWAYS])
    found = docs.select("*", F.expr(f"concat({plain})").alias("plain spans"), F.expr(_spans(whole, KINDS[-1])).alias("other spans"))
    free = "filter(`other spans`, o -> not exists(`plain spans`, p -> p.start < o.end and o.start < p.end))"
    return found.withColumn("candidate spans", F.expr(f"concat(`plain spans`, {free})")).drop("plain spans", "other spans")


def learn(patterns: list[tuple], rounds: int = 30) -> dict[str, float]:
    """Weights of the span classifier from counted candidates: (kind, *features, count).

    Each kind gets its own reliabilities. A labeler's votes start out as mostly
    right, and one made-up vote of each sort keeps unseen votes possible.
    """
    weights: dict[str, float] = {}
    for kind in {p[0] for p in patterns}:
        rows = [(p[1:-1], p[-1]) for p in patterns if p[0] == kind]
        belief = [1 / (1 + exp(-sum(f[:3]))) for f, _ in rows]
        for step in range(rounds + 1):
            # The last step trains on all features; those before it on the votes alone.
            used = range(len(_FEATURES) if step == rounds else 3)
            real = 1 + sum(b * n for b, (_, n) in zip(belief, rows))
            other = 1 + sum((1 - b) * n for b, (_, n) in zip(belief, rows))
            table: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])
            for b, (features, n) in zip(belief, rows):
                for i in used:
                    table[i, features[i]][0] += b * n
                    table[i, features[i]][1] += (1 - b) * n
            odds = {k: log(a / (real + 2)) - log(c / (other + 2)) for k, (a, c) in table.items()}
            prior = log(real / other)
            belief = [
                1 / (1 + exp(-max(-30, min(30, prior + sum(odds[i, f[i]] for i in used))))) for f, _ in rows
            ]
        weights[f"{kind}"] = prior
        weights |= {f"{kind} {_FEATURES[i]} {value}": w for (i, value), w in odds.items()}
    return weights


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with ``personal_data``, in order of kind and start.

    A span has ``kind`` (a place in KINDS), ``start`` and ``end`` (code points, end
    exclusive) and ``score``, the classifier's belief. A null text has none. All
    columns stay, but one named ``personal_data`` is replaced.

    Texts are read twice, once to count votes and once to score; only the counts,
    at most some thousand combinations whatever the corpus, reach the driver.
    """
    single = _candidates(docs.select(quoted(text)), text).select(F.inline("candidate spans"))
    counts = single.groupBy("kind", *_FEATURES).count().collect()
    weights = learn([tuple(r) for r in counts])
    table = F.create_map(*[F.lit(x) for pair in (weights or {"": 0.0}).items() for x in pair])
    named = " + ".join(f"coalesce(try_element_at(`span weights`, concat_ws(' ', x.kind, '{f}', x.{f})), 0)" for f in _FEATURES)
    score = f"1 / (1 + exp(-(coalesce(try_element_at(`span weights`, string(x.kind)), 0) + {named})))"
    spans = F.expr(f"""
        array_sort(filter(
          transform(`candidate spans`, x -> named_struct('kind', x.kind, 'start', x.start, 'end', x.end, 'score', {score})),
          s -> s.kind < {ALWAYS} or s.score >= {MIN_SCORE}))""")
    kept = docs.select(*without(docs, ["personal_data"]))
    return _candidates(kept, text).withColumn("span weights", table).withColumn("personal_data", spans).drop("candidate spans", "span weights")


def span_list(spans: str) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with the kind in angle brackets for each span of personal data.

    Overlapping spans give one mark, that of the first. Null texts stay null.
    """
    names = ", ".join(f"'<{k}>'" for k in KINDS)
    own = quoted(text)
    pieces = f"""
        aggregate(
          array_sort(transform(personal_data, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind))),
          named_struct('at', 0, 'pieces', cast(array() as array<string>)),
          (done, s) -> if(s.start < done.at,
            named_struct('at', greatest(done.at, s.end), 'pieces', done.pieces),
            named_struct('at', s.end, 'pieces', concat(done.pieces, array(
              substring({own}, done.at + 1, s.start - done.at), array({names})[s.kind])))),
          done -> array_join(array_append(done.pieces, substring({own}, done.at + 1)), ''))"""
    whole = docs.select(F.struct("*").alias("document row"), F.col(own))
    new = F.expr(f"if(size(personal_data) = 0, {own}, {pieces})")
    found = find_personal_data(whole, text).select(F.col("document row").withField(own, new).alias("document row"))
    return found.select("document row.*")
