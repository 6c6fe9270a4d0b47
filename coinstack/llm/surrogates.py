"""Keyed surrogates for personal data, in DataFrame functions only.

E-mail addresses, IPv4 addresses, phone, card, bank account and social security
numbers and titled names are found by one pattern.  Names that a title introduces are
then also found without it, anywhere in the same text; names that no title introduces
stay.  A phone number is one entity however it is written, with or without its country
code, and so is a word of a name within a text.  Phone numbers need a country code or a national
grouping: ten digits in a row without a leading zero could be any number, and stay.
Each entity gets a replacement that depends on a secret key
and on the entity alone, so it reads the same wherever it occurs, and that keeps
its type: the shape of an address, the grouping of a number and the checksum
of a card or bank account, a name's script and gender.

Before texts are rewritten, the corpus's distinct entities are checked: if two
of them would share a replacement, or one would become another real entity, all
but one draw again until none do.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack.llm.tables import read_table, staged

KEY_SETTING = "spark.coinstack.surrogateKey"

# Titles that show a person's gender.
MALE_TITLES = ("Mr", "Herr", "Señor", "Monsieur", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа")
OTHER_TITLES = ("Dr", "Prof", "Doctor", "Professor", "Доктор", "Профессор")

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
# The North American grouping comes first, so that a number behind such a phone number stays out of it.
_PHONE = (
    r"(?:\+[0-9]{1,3}[ -]?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|\+1[ -]?[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}(?![0-9])"
    r"|\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?(?:[ -]?[0-9]{2,4}){2,3}(?!\.?[0-9])"
)
_AREA = r"(?:\(0[1-9][0-9]{0,4}\) ?|0[1-9][0-9]{0,4}(?: ?[/-] ?|[ .]))"
_NATIONAL = "|".join(
    (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",  # 555-123-4567
        r"(?:8[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{2}[ -][0-9]{2}",  # 8 (495) 123-45-67
        r"0[1-9](?:[ .-][0-9]{2}){4}",  # 01 23 45 67 89
        rf"{_AREA}(?:[0-9]{{5,8}}|[0-9]{{3,4}}[ .-][0-9]{{3,4}}|[0-9]{{3}}[ .-][0-9]{{2}}[ .-][0-9]{{2}})",  # 0171 2345678
        r"0[1-9][0-9]{1,4}(?: ?[/-] ?|[ .])[0-9]{2}(?:[ .-][0-9]{2}){2,3}",  # 0171 23 45 67
        r"0[1-9][0-9]{8,9}",  # 01712345678
        r"[6-9][0-9]{2}(?:(?:[ .-][0-9]{2}){3}|(?:[ -][0-9]{3}){2})|9[0-9][ -][0-9]{3}[ -][0-9]{2}[ -][0-9]{2}",  # 612 34 56 78
        r"(?:\+|00)[1-9][0-9]{0,2}[ .-]?(?:\(0\) ?)?"  # +33 1 23 45 67 89
        r"(?:[0-9](?:[ .-][0-9]{2}){4}|[0-9]{2,4}[ .-][0-9]{5,8}|[0-9]{1,4}(?:[ .-][0-9]{2,4}){2,3})",
    )
)
_CARD_GROUPS = r"[0-9]{4}[ -](?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{6}[ -][0-9]{5})(?![0-9])"
_NATIONAL = rf"(?=[+(0-9])(?!{_CARD_GROUPS})(?<![\p{{L}}0-9+]|[0-9][./-])(?:{_NATIONAL})(?![0-9]|[./-][0-9])"
_CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
# O'Brien and Smith-Jones are one name each; initials and particles may stand before a name.
_NAME = r"(?:(?:\p{Lu}\.|von|van|der|den|de|del|la|du|di|da) )*+(?:\p{L}['’])?+\p{Lu}\p{L}++(?:['’-]\p{Lu}\p{L}++)*+"
_TITLES = rf"(?:(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.? )++"
_PERSON = rf"(?=\p{{Lu}})(?<!\p{{L}}){_TITLES}{_NAME}(?: {_NAME})?"
_SOCIAL = r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_ACCOUNT = (
    r"(?=[A-Z]{2}[0-9])(?<![\p{L}0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"
    r"(?:(?: ?[0-9]{4}){2,6}(?: ?[0-9][A-Z0-9]{0,2})?| ?[0-9]{4} ?[0-9]{3})(?![\p{L}0-9])"
)
_ENTITY = "|".join((_EMAIL, _ADDRESS, _ACCOUNT, _SOCIAL, _PHONE, _NATIONAL, _CARD, _PERSON))

# What may stand before the national part of a phone number: a country code of one, two
# or three digits, or the digit that dials long distance.
_COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
_PHONE_PREFIX = rf"^(?:(?:\+|00)(?:{_COUNTRY})0?|0|[18](?=[0-9]{{10}}$))"

# An entity that clashed this often draws from a larger range, which many entities of a shape can't fill.
WIDER_FROM = 4

# Syllables of invented names are a consonant and a vowel sound; the last one follows the gender, or the surname.
_LATIN = ("b c d f g h j k l m n p r s t v", "a e i o u ai au ea ei eo ia ie io oa oi ou")
_CYRILLIC = ("б в г д ж з к л м н п р с т ф х", "а е и о у я ю ай ей ой уй ау иа ие ио уа")
_ENDINGS = {"male": ("ron", "рон"), "female": ("lia", "лия"), "other": ("ren", "рен"), "surname": ("mer", "мер")}


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), "address")
        .when(entity.rlike("^[A-Z]{2}[0-9]{2}"), "account")
        .when(entity.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "social")
        .when(entity.rlike(rf"^(?!{_CARD_GROUPS})(?:[+(]|00[1-9][0-9]{{0,2}}[ .-]|(?:[^0-9]*[0-9]){{7,12}}[^0-9]*$)"), "phone")
        .when(entity.rlike("^[0-9]"), "card")
        .otherwise("person")
    )


def _titles(mention: Column) -> Column:
    return F.regexp_extract(mention, f"^{_TITLES}", 0)


def _parts(mention: Column) -> Column:
    """The entities that a mention names, as "kind:value"; a name has one for each word."""
    titles = _titles(mention)
    gender = F.lit("other")
    for name, known in (("male", MALE_TITLES), ("female", FEMALE_TITLES)):
        gender = F.when(titles.rlike(rf"(?:^| )(?:{'|'.join(known)})[. ]"), name).otherwise(gender)
    words = F.split(F.substring(mention, F.length(titles) + 1, F.length(mention)), " ")
    names = F.transform(
        words, lambda word, at: F.concat(F.when(at == F.size(words) - 1, "surname").otherwise(gender), F.lit(":"), word)
    )
    kind = _kind(mention)
    value = (
        F.when(kind == "phone", F.regexp_replace(F.regexp_replace(mention, "[^0-9+]", ""), _PHONE_PREFIX, ""))
        .when(kind.isin("card", "social", "account"), F.regexp_replace(mention, "[^0-9A-Z]", ""))
        .otherwise(F.lower(mention))
    )
    return F.when(kind == "person", names).otherwise(F.array(F.concat(kind, F.lit(":"), value)))


def _named(word: Column, names: Column) -> Column:
    """What a word stands for among a text's names: a first name, if it ever is one."""
    return F.array_min(F.filter(names, lambda e: _value(e) == word))


def _introduced(mentions: Column) -> Column:
    """The distinct name entities of titled mentions, without initials and particles."""
    titled = F.filter(mentions, lambda m: m.rlike(rf"^(?:{_PERSON})$"))
    return F.filter(F.array_distinct(F.flatten(F.transform(titled, _parts))), lambda e: _value(e).rlike(r"\p{Lu}.*\p{L}$"))


def _value(entity: Column) -> Column:
    return F.substring(entity, F.instr(entity, ":") + 1, F.length(entity))


def _checksum(digits: Column) -> Column:
    """The checksum remainder of a card number: every second digit from the right counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(each, lambda d, at: F.when(at % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10


def _account_check(account: Column) -> Column:
    """The two check digits of a bank account number, whose own ones are ignored."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 2), F.lit("00"))
    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda r, c: F.when(c.rlike("[0-9]"), r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97,
    )
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _surrogate(entity: Column, key: str, draw: Column) -> Column:
    """The replacement value of a "kind:value" entity at its ``draw``-th attempt."""
    kind, value = F.substring_index(entity, ":", 1), _value(entity)
    noise = F.sha2(F.concat_ws("|", F.lit(key), entity, draw.cast("string")), 512)
    digits = F.regexp_replace(noise, "[a-f]", "")
    letters = F.translate(noise, "0123456789abcdef", "bcdfghklmnprstvz")

    wider = draw >= WIDER_FROM

    local = F.substring_index(value, "@", 1)
    shaped = F.transform(
        F.split(local, ""),
        lambda c, at: F.when(c.rlike("[a-z]"), F.substring(letters, at % 120 + 1, F.lit(1)))
        .when(c.rlike("[0-9]"), F.substring(digits, at % 40 + 1, F.lit(1)))
        .otherwise(c),
    )
    host = F.sha2(F.concat_ws("|", F.lit(key), F.substring_index(value, "@", -1)), 256)
    host = F.translate(F.substring(host, 1, 8), "0123456789abcdef", "bcdfghklmnprstvz")
    tail = F.when(wider, F.substring(letters, 121, 8)).otherwise("")
    email = F.concat(F.array_join(shaped, ""), tail, F.lit("@"), host, F.lit(".example.com"))

    octets = [F.conv(F.substring(noise, at, 2), 16, 10) for at in (1, 3, 5)]
    # Private addresses and reserved ones (240 to 254), then numbers that are no addresses: none belongs to anybody.
    first = F.conv(F.substring(noise, 7, 2), 16, 10).cast("int")
    first = F.when(wider, 256 + first).when(first % 16 == 0, 10).otherwise(239 + first % 16)
    address = F.concat_ws(".", first.cast("string"), *octets)

    # Numbers that begin with 9 are no social security numbers.  Where a corpus holds most
    # numbers of a short length, those that clash get longer ones.
    size = F.length(value)
    start = F.when(kind == "social", "9").otherwise(F.translate(F.substring(digits, 1, 1), "01", "98"))
    longer = F.when(wider, F.substring(digits, 31, 6)).otherwise("")
    number = F.concat(start, F.substring(digits, F.lit(2), size - 1), longer)

    signs = F.transform(
        F.split(F.substring(value, F.lit(5), size), ""),
        lambda c, at: F.when(c.rlike("[0-9]"), F.substring(digits, at + 1, F.lit(1))).otherwise(F.upper(F.substring(letters, at + 1, F.lit(1)))),
    )
    account = F.concat(F.substring(value, 1, 4), F.array_join(signs, ""))
    account = F.concat(F.substring(value, 1, 2), _account_check(account), F.substring(account, F.lit(5), size))

    # A card keeps its first digit.
    drawn = F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(1), size - 1))
    open_end = F.concat(F.substring(drawn, F.lit(1), size - 1), F.lit("0"))
    last = F.pmod(_checksum(value) - _checksum(open_end), F.lit(10))
    card = F.concat(F.substring(drawn, F.lit(1), size - 1), last.cast("string"))

    cyrillic = value.rlike(r"^\p{IsCyrillic}")
    places = [F.conv(F.substring(noise, at, 1), 16, 10).cast("int") for at in range(1, 13)]

    def name(sounds: tuple[str, str], script: int) -> Column:
        tables = [F.array(*map(F.lit, row.split())) for row in sounds]
        spelled = [tables[at % 2][p] for at, p in enumerate(places)]
        ending = F.when(kind == "surname", _ENDINGS["surname"][script])
        for gender in ("male", "female"):
            ending = ending.when(kind == gender, _ENDINGS[gender][script])
        more = F.when(wider, F.concat(*spelled[8:])).otherwise("")
        return F.initcap(F.concat(*spelled[:8], more, ending.otherwise(_ENDINGS["other"][script])))

    return (
        F.when(kind == "email", email)
        .when(kind == "address", address)
        .when(kind.isin("phone", "social"), number)
        .when(kind == "account", account)
        .when(kind == "card", card)
        .otherwise(F.when(cyrillic, name(_CYRILLIC, 1)).otherwise(name(_LATIN, 0)))
    )


def _poured(mention: Column, signs: Column) -> Column:
    """Write digits and capitals over those of a mention, from its end, keeping what stands between and before them.

    Signs that find no place follow at the end.
    """
    n_places = F.length(F.regexp_replace(mention, "[^0-9A-Z]", ""))
    n_kept = F.greatest(n_places - F.length(signs), F.lit(0))
    start = F.struct(F.lit("").alias("text"), (1 - n_kept).alias("at"))
    return F.aggregate(
        F.split(mention, ""),
        start,
        lambda seen, c: F.struct(
            F.concat(seen["text"], F.when(c.rlike("[0-9A-Z]") & (seen["at"] > 0), F.substring(signs, seen["at"], F.lit(1))).otherwise(c)).alias("text"),
            (seen["at"] + c.rlike("[0-9A-Z]").cast("int")).alias("at"),
        ),
        lambda seen: F.concat(seen["text"], F.substring(signs, seen["at"], F.length(signs))),
    )


def _replacement(mention: Column, key: str, redrawn: Column, names: Column) -> Column:
    """What stands for a mention; ``redrawn`` maps entities to their draw, if not the first.

    A name without a title is looked up in ``names``, the entities that titles introduce.
    """
    kind = _kind(mention)
    untitled = (kind == "person") & ~mention.contains(" ")
    titled = F.transform(_parts(mention), lambda e: F.coalesce(F.when(e.startswith("surname:"), _named(_value(e), names)), e))
    parts = F.when(untitled, F.array(_named(mention, names))).otherwise(titled)
    new = F.transform(parts, lambda e: _surrogate(e, key, F.coalesce(F.element_at(redrawn, e), F.lit(0))))
    return (
        F.when(kind == "person", F.concat(_titles(mention), F.array_join(new, " ")))
        .when(kind.isin("phone", "card", "social", "account"), _poured(mention, new[0]))
        .otherwise(new[0])
    )


def redraws(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose first replacement is taken, with the draw that is free.

    ``entities`` holds distinct "kind:value" strings.  A replacement is taken if a
    smaller entity of the kind has it, or if it is a real entity itself.
    """
    kind = F.substring_index("entity", ":", 1)
    drawn = entities.select("entity", F.lit(0).alias("draw"))
    while True:
        found = staged(drawn.withColumn("new", F.concat(kind, F.lit(":"), _surrogate(F.col("entity"), key, F.col("draw")))), "surrogates")
        shared = found.groupBy("new").agg(F.min("entity").alias("owner"), F.count("*").alias("n")).where("n > 1")
        again = found.join(shared, "new").where("entity <> owner").select("entity")
        real = found.join(entities.select(F.col("entity").alias("new")), "new", "left_semi").select("entity")
        clashing = staged(again.union(real).distinct(), "surrogate-clashes")
        if not clashing.limit(1).count():
            return found.where("draw > 0").select("entity", "draw")
        missed = clashing.withColumn("step", F.lit(1))
        drawn = found.join(missed, "entity", "left").select("entity", (F.col("draw") + F.coalesce("step", F.lit(0))).alias("draw"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; all other columns and rows stay as they are.

    Null and empty texts are returned as they are, very long ones are searched whole, and
    repeated rows stay repeated and equal.  An empty table stays empty.  Adds
    ``n_surrogates``, the number of replaced mentions (a column of that name is replaced).
    """
    columns = [c for c in docs.columns if c.lower() != "n_surrogates"]
    docs = docs.select(F.struct("*").alias("doc"), "text")
    found = F.regexp_extract_all(F.col("text"), F.lit(_ENTITY), F.lit(0))
    entities = docs.select(F.explode(found).alias("mention")).select(F.explode(_parts(F.col("mention"))).alias("entity"))
    changed = redraws(staged(entities.distinct(), "entities"), key)
    no_redraws = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<int>"))
    rows, redrawn = docs, no_redraws
    if changed.limit(1).count():
        # Only texts that name such an entity get an entry, found by the text's digest.
        digest = F.md5(F.col("text").cast("binary"))
        named = docs.select(digest.alias("text_key"), F.explode(found).alias("mention"))
        named = named.select("text_key", F.explode(_parts(F.col("mention"))).alias("entity")).distinct()
        pairs = F.map_from_entries(F.collect_list(F.struct("entity", "draw"))).alias("redrawn")
        by_text = staged(named.join(changed, "entity").groupBy("text_key").agg(pairs), "redraws")
        rows = docs.withColumn("text_key", digest).join(by_text, "text_key", "left")
        redrawn = F.coalesce("redrawn", no_redraws)
    # Longer names come first; a plural or genitive "s" may follow.
    plain = F.array_join(F.reverse(F.array_sort(F.transform("names", _value))), "|")
    pattern = F.concat(F.lit(_ENTITY + r"|(?<!\p{L})(?:"), plain, F.lit(r")(?=s?(?!\p{L}))"))
    pattern = F.when(F.size("names") > 0, pattern).otherwise(_ENTITY)
    every = F.when(F.size("names") > 0, F.regexp_extract_all(F.col("text"), F.col("pattern"), F.lit(0))).otherwise(F.col("found"))
    rows = rows.withColumn("found", found).withColumn("names", _introduced(F.col("found")))
    rows = rows.withColumn("pattern", pattern).withColumn("found", every)
    new = F.transform("found", lambda m: _replacement(m, key, redrawn, F.col("names")))
    # The text between mentions, each followed by the mention's replacement.
    between = F.split(F.col("text"), F.col("pattern"))
    woven = F.array_join(F.transform(F.arrays_zip(between.alias("a"), new.alias("b")), lambda p: F.concat(p["a"], F.coalesce(p["b"], F.lit("")))), "")
    n_found = F.coalesce(F.size("found"), F.lit(0))
    kept = [F.when(n_found > 0, woven).otherwise(F.col("text")).alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in columns]
    return rows.select(*kept, F.greatest(n_found, F.lit(0)).cast("long").alias("n_surrogates"))


def surrogate_key(spark: SparkSession) -> str:
    """The key from the session's settings, or a fresh one that nobody can link to another run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def surrogates_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with surrogates for personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(docs, surrogate_key(spark))
