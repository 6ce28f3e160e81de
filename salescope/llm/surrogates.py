"""Personal data: replace each detected entity by a made-up one of the same kind.

A keyed hash turns an entity into its surrogate, so one entity has the same surrogate
in every document. Surrogates keep what readers and parsers rely on: digits stay digits
in the same grouping, letters keep case and script, card and bank account numbers keep
valid check digits, and a name keeps the gender that its title shows. Names are replaced word by word,
so a surname alone has the surrogate that it has in the full name. Two entities may hash to one
surrogate, or a surrogate may equal an entity that really occurs. Both are checked over
the whole table, and the entities concerned draw again until all surrogates differ.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.batches import map_rows
from salescope.sources.tables import read_table

CAPITALS = "".join(c for c in map(chr, range(0x530)) if c.isupper())
# A capitalised word, and a name of such words with initials, hyphens and particles between them.
WORD = rf"\b(?!(?:Mrs?|Ms|Herrn?|Frau|Monsieur|Madame|Señora?)\b)(?:[{CAPITALS}]['’](?=[{CAPITALS}]))?[{CAPITALS}]\w+"
LINK = rf"(?:[{CAPITALS}]\. ?|v[ao]n (?:de[nr]? )?)*"
NAME = rf"(?:(?:de|du|di|da|zu) (?:la )?)?{LINK}{WORD}(?:[ -]{LINK}{WORD})*"
TITLED_WORD = re.compile(WORD)
BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Kinds in order of precedence where matches overlap.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    # A book number has 13 digits and starts with 978 or 979, as no card does.
    "card": r"(?<![\d.])(?!97[89](?:[ -]?\d){10}(?![ -]?\d))\d(?:[ -]?\d){12,18}(?![\d.]?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "ip": rf"(?<![\d.])(?:{BYTE}\.){{3}}{BYTE}(?![\d]|\.\d)",
    # Digits in threes after points or spaces are an amount, unless they start with 0, + or a bracket.
    "phone": r"(?<![\w+])(?<!\d[.,])(?![1-9]\d{1,2}(?:\.\d{3}\.\d{3}| \d{3} \d{3})(?!\d))(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])",
    "male name": rf"\b(?:Mr\.?|Herrn?|Monsieur|Señor|господин) {NAME}",
    "female name": rf"\b(?:Mrs\.?|Ms\.?|Frau|Madame|Señora|госпожа) {NAME}",
}
ENTITY = re.compile("|".join(f"(?P<{kind.replace(' ', '_')}>{pattern})" for kind, pattern in PATTERNS.items()))
# A text with an entity holds a digit, an at sign or a title.
MAY_HOLD = r"[0-9@]|\b(Mrs?|Ms|Herrn?|Frau|Monsieur|Madame|Señora?|господин|госпожа)\b"

# Syllables of made-up names, and endings by script and gender.
SYLLABLES = {"latin": "bel cor dan fen gar hal jor kel lan mar nor pel ran sel tor val".split(),
             "cyrillic": "бел вол гор дан кор лев мар нор пол рад сол тар".split()}
ENDINGS = {("latin", "male"): "den man son ton".split(), ("latin", "female"): "a ine elle ia".split(),
           ("cyrillic", "male"): "ов ин ский ев".split(), ("cyrillic", "female"): "ова ина ская ева".split()}


def luhn_digit(digits: str) -> str:
    """Check digit that makes ``digits`` and itself a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an international bank account number."""
    digits = "".join(str(int(c, 36)) for c in account + country + "00" if c.isalnum())
    return f"{98 - int(digits) % 97:02}"


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The replacement of ``entity``; each attempt draws another one.

    Surrogates grow longer after some attempts, names and addresses sooner than numbers, so
    they never run out.
    """
    seed = hmac.digest(key, f"{kind}\n{attempt}\n{entity}".encode(), "sha512")
    number = int.from_bytes(seed, "big")

    def draw(count: int) -> int:
        nonlocal number
        number, drawn = divmod(number or int.from_bytes(hmac.digest(key, seed, "sha512"), "big"), count)
        return drawn

    if kind.endswith("name"):
        script = "cyrillic" if re.match("[А-Яа-яЁё]", entity) else "latin"
        syllables, endings = SYLLABLES[script], ENDINGS[script, kind.split()[0]]
        stem = "".join(syllables[draw(len(syllables))] for _ in range(2 + attempt // 4))
        return (stem + endings[draw(len(endings))]).capitalize()
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4 + attempt // 16))

    def like(c: str) -> str:
        if c.isdecimal():
            return str(draw(10))
        for first, last in ("az", "AZ", "ая", "АЯ"):
            if first <= c <= last:
                return chr(ord(first) + draw(ord(last) - ord(first) + 1))
        return c

    if kind == "email":
        local, _, domain = entity.partition("@")
        longer = local + "a" * (attempt // 4)
        return "".join(map(like, longer)) + "@" + "".join(map(like, domain.rpartition(".")[0])) + ".example"
    country = re.match(r"\+\d{1,3}", entity) if kind == "phone" else None
    start = country.end() if country else {"iban": 2, "card": 1}.get(kind, 0)
    made = entity[:start] + "".join(map(like, entity[start:] + "0" * (attempt // 16)))
    if kind == "card" and luhn_digit(re.sub(r"\D", "", entity)[:-1]) == entity[-1]:
        made = made[:-1] + luhn_digit(re.sub(r"\D", "", made)[:-1])
    if kind == "iban" and iban_digits(entity[:2], entity[4:]) == entity[2:4]:
        made = made[:2] + iban_digits(made[:2], made[4:]) + made[4:]
    return made


def name_words(text: str, start: int, end: int) -> Iterator[re.Match]:
    """The words of a titled name, without its title."""
    return TITLED_WORD.finditer(text, text.index(" ", start), end)


def entities(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(kind, entity, start, end) of the personal data in a text, in order.

    Each word of a titled name is an entity, wherever the text mentions it: with the title,
    alone, or before it. Where titles of both genders bear a word, the last one before it
    counts. Initials stay.
    """
    found = [(m.lastgroup.replace("_", " "), m[0], *m.span()) for m in ENTITY.finditer(text)]
    kinds: dict[str, str] = {}
    for kind, entity, start, end in found:
        if kind.endswith("name"):
            for word in name_words(text, start, end):
                kinds.setdefault(word[0], kind)
    if not kinds:
        yield from found
        return
    at = 0
    for kind, entity, start, end in [*found, ("", "", len(text), len(text))]:
        yield from ((kinds[m[0]], m[0], *m.span()) for m in TITLED_WORD.finditer(text, at, start) if m[0] in kinds)
        if kind.endswith("name"):
            for word in name_words(text, start, end):
                kinds[word[0]] = kind
                yield kind, word[0], *word.span()
        elif kind:
            yield kind, entity, start, end
        at = end


def with_surrogates(text: str, surrogates: dict[str, str]) -> tuple[str, int]:
    """``text`` with its entities replaced, and their number; ``surrogates`` has kind:entity as keys."""
    parts, at, count = [], 0, 0
    for kind, entity, start, end in entities(text) if surrogates else ():
        parts += [text[at:start], surrogates[f"{kind}:{entity}"]]
        at, count = end, count + 1
    return "".join(parts) + text[at:], count


def assign_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, surrogate) of the distinct entities in ``found``, all different.

    An entity keeps its surrogate if no other entity of a smaller hash drew the same and
    no document holds it as real data; the others draw again.
    """

    @F.pandas_udf("string")
    def draw(kinds: pd.Series, names: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kinds, names, attempts)], dtype=object)

    known = found.select("kind", "entity").distinct().withColumn("attempt", F.lit(0))
    known = known.withColumn("surrogate", draw("kind", "entity", "attempt")).checkpoint()
    real = known.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
    first = Window.partitionBy("surrogate").orderBy("attempt", F.xxhash64("entity"), "kind", "entity")
    while True:
        checked = known.join(real, "surrogate", "left").withColumn(
            "clash", F.col("real").isNotNull() | (F.row_number().over(first) > 1)
        )
        if checked.filter("clash").isEmpty():
            return known.drop("attempt")
        again = F.col("attempt") + F.col("clash").cast("int")
        drawn = F.when(F.col("clash"), draw("kind", "entity", again)).otherwise(F.col("surrogate"))
        known = checked.select("kind", "entity", again.alias("attempt"), drawn.alias("surrogate")).checkpoint()


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and their number in ``n_replaced``.

    Only rows that may hold personal data are shuffled, to meet the surrogates of their
    entities; the others pass by. NULL and empty texts stay as they are, repeated rows
    are changed alike, and all other columns are kept.
    """
    may_hold = F.coalesce(F.col("text").rlike(MAY_HOLD), F.lit(False))

    def rows(text: str) -> Iterator[tuple]:
        text_key = hashlib.md5(text.encode()).hexdigest()
        yield from {(text_key, kind, entity) for kind, entity, _, _ in entities(text)}

    found = map_rows(docs.filter(may_hold).select("text"), lambda: rows, "text_key string, kind string, entity string")
    found = found.distinct().checkpoint()
    chosen = (
        found.join(assign_surrogates(found, key), ["kind", "entity"])
        .groupBy("text_key")
        .agg(F.collect_list(F.struct(F.concat_ws(":", "kind", "entity").alias("entity"), "surrogate")).alias("pairs"))
        .select("text_key", F.col("pairs.entity").alias("known"), F.col("pairs.surrogate").alias("drawn"))
    )

    @F.pandas_udf("text string, n_replaced bigint")
    def replaced(texts: pd.Series, known: pd.Series, drawn: pd.Series) -> pd.DataFrame:
        changed = [
            with_surrogates(text, {} if names is None else dict(zip(names, others)))
            for text, names, others in zip(texts, known, drawn)
        ]
        return pd.DataFrame(changed, columns=["text", "n_replaced"])

    # The rows' own columns travel in one struct, so none can clash with those made here.
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_replaced")]
    rows_of = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"), may_hold.alias("may_hold"))
    changed = (
        rows_of.filter("may_hold")
        .withColumn("text_key", F.md5(F.col("text").cast("binary")))
        .join(chosen, "text_key", "left")
        .select("row", replaced("text", "known", "drawn").alias("replaced"))
        .select(*others, "replaced.*")
    )
    same = rows_of.filter("not may_hold").select(*others, "text", F.lit(0).cast("bigint").alias("n_replaced"))
    return same.unionByName(changed)


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret key in the session setting ``spark.salescope.surrogateKey``.

    Without the setting, each call draws a new random key: nobody can compute the surrogates
    again, and those of two runs don't match.
    """
    return (spark.conf.get("spark.salescope.surrogateKey", "") or secrets.token_hex(32)).encode()


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text with personal data replaced."""
    return replace_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"), surrogate_key(spark))
