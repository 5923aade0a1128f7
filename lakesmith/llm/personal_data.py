"""Personal data replaced by keyed surrogates, with built-in Spark functions.

Emails, IP addresses, phone, card, bank account and social security numbers, and names after a
title or an introduction ("My name is ...") are replaced by values of the same kind and format:
digits stay digits, separators and letter case stay, card and account numbers keep valid check
digits, and names keep the title's gender and the script. A
surrogate belongs to a normal form: the digits of a number, an address in lower case, a
surname or a first name by itself. So one entity has the same surrogate in all texts and
spellings, and each place keeps its own format. Names found so are also replaced
where the same text repeats them without one. Surrogates are compared over the whole corpus:
where two forms would share one, or one is itself a form of the corpus, all but one try again.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.tables import read_table, written

#: A capitalized word without a possessive ending.
_NAME = r"\p{Lu}(?:\p{L}|-(?=\p{L})|'(?=\p{L})(?!s(?!\p{L})))+"
#: Titles of men, women and both, and words that introduce a name.
TITLES = "Mr|Herr|Señor|Sr|Signor|Monsieur|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Señorita|Signora|Madame|Mme|Mlle|Госпожа"
NEUTRAL_TITLES = "Dr|Prof|Professor|Professorin|Доктор|Профессор"
INTRODUCTIONS = "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Mm]e llamo|[Mm]i nombre es|[Jj]e m'appelle|[Мм]еня зовут"
LEAD = rf"(?:{INTRODUCTIONS}|(?:{TITLES}|{FEMALE_TITLES}|{NEUTRAL_TITLES})\.?)"
#: Small words inside surnames.
PARTICLES = r"(?:(?:de|del|della|der|den|di|da|dos|du|la|le|los|las|van|von|zu|ter|bin) ){0,3}"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Patterns by kind; the first that matches an entity names its kind.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,24}(?![A-Za-z0-9-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)|(?<!\d)3[47](?:\d{13}|\d\d \d{6} \d{5}|\d\d-\d{6}-\d{5})(?!\d)",
    "social": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w+.-])\d{3}[-. ]\d{3}[-. ]\d{4}(?![\w.-]*\d)",
    "name": rf"(?<![\p{{L}}])(?:{LEAD} )+{PARTICLES}{_NAME}(?: {PARTICLES}{_NAME})?",
}
ANY = "|".join(f"(?:{x})" for x in KINDS.values())
#: In texts with names, their other capitalized words are looked at too.
ANY_OR_WORD = rf"{ANY}|(?<!\p{{L}}){_NAME}(?![\w.%+-]*@)"
#: Texts without any of these hold no entity, which is quicker to see.
MAYBE = rf"[@0-9]|{TITLES}|{FEMALE_TITLES}|{NEUTRAL_TITLES}|{INTRODUCTIONS}"
FIRST_NAMES = {
    "latin": (("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leo", "Oscar"), ("Alma", "Clara", "Diana", "Elena", "Flora", "Helena", "Irene", "Laura", "Marta", "Nina")),
    "cyrillic": (("Антон", "Борис", "Виктор", "Глеб", "Денис"), ("Анна", "Вера", "Дарья", "Елена", "Нина")),
}
#: The country code of a phone number without separators.
COUNTRY = r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?"
SYLLABLES = {"latin": ("ba", "den", "fi", "gor", "hal", "ki", "lan", "mer", "no", "pel", "ras", "sto", "tur", "vin", "wel", "zan"), "cyrillic": ("ба", "ве", "гор", "до", "жи", "зан", "кол", "ле", "мар", "но", "пет", "ро", "сав", "ту", "фё", "шу")}


def _stream(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *(x.cast("string") for x in parts)).cast("binary"), 256)


def _number(stream: Column, at: Column, digits: int = 7) -> Column:
    """A number out of so many hexadecimal digits of a stream."""
    return F.conv(F.substring(stream, at.cast("int"), F.lit(digits)), 16, 10).cast("int")


def _shaped(text: Column, stream: Column) -> Column:
    """``text`` with other letters and digits in place of its own, of the same class and case."""
    pick = lambda letters, i: F.substring(F.lit(letters), _number(stream, i % 64 + 1, 1) % len(letters) + 1, F.lit(1))

    def other(x: Column, i: Column) -> Column:
        return F.when(x.rlike("[0-9]"), pick("0123456789", i)).when(x.rlike("[a-z]"), pick("abdefgiklmnoprst", i)).when(x.rlike("[A-Z]"), pick("ABDEFGIKLMNOPRST", i)).otherwise(x)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _checked(card: Column) -> Column:
    """A card number with its last digit set so that the Luhn sum is right."""
    digits = F.reverse(F.split(F.regexp_replace(card, r"\D", ""), ""))
    doubled = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    total = F.aggregate(F.transform(digits, lambda x, i: F.when(i == 0, 0).when(i % 2 == 1, doubled(x.cast("int"))).otherwise(x.cast("int"))), F.lit(0), lambda a, x: a + x)
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), ((10 - total % 10) % 10).cast("string"))


def _account(form: Column, stream: Column) -> Column:
    """An international bank account number of the same country and shape, with the right check digits."""
    country, rest = F.substring(form, 1, 2), _shaped(F.substring(form, F.lit(5), F.length(form)), stream)
    step = lambda a, x: F.when(x.rlike("[0-9]"), a * 10 + x.cast("int")).otherwise(a * 100 + F.ascii(x) - 55) % 97
    left = F.aggregate(F.split(F.concat(rest, country, F.lit("00")), ""), F.lit(0), step)
    return F.concat(country, F.lpad((98 - left).cast("string"), 2, "0"), rest)


def _named(kind: Column, form: Column, stream: Column, attempt: Column) -> Column:
    """A surname or first name; more syllables with each attempt, so that there are always enough."""

    def in_script(script: str) -> Column:
        choose = lambda values: F.element_at(F.array(*map(F.lit, values)), _number(stream, F.lit(1)) % len(values) + 1)
        syllables = lambda n: F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at(F.array(*map(F.lit, SYLLABLES[script])), _number(stream, (i - 1) % 40 + 20, 1) + 1)), "")
        men, women = FIRST_NAMES[script]
        female = kind.endswith("female")
        first = F.when(female, choose(women)).otherwise(choose(men))
        ending = F.when(female, "ова").otherwise("ов") if script == "cyrillic" else F.lit("")
        return F.initcap(F.when(kind.startswith("surname"), F.concat(syllables(attempt + 3), ending)).when(attempt > 0, F.concat(syllables(attempt), F.lower(first))).otherwise(first))

    return F.when(form.rlike(r"\p{IsCyrillic}"), in_script("cyrillic")).otherwise(in_script("latin"))


def surrogate(kind: Column, form: Column, attempt: Column, key: str) -> Column:
    """The replacement of a normal form at its ``attempt``-th try.

    There are only so many values of a short form's shape, so after failed attempts emails
    and phone numbers grow and the parts of IP addresses take any length.
    """
    stream = _stream(key, kind, form, attempt)
    domain = F.substring_index(form, "@", -1)
    host = F.concat(_shaped(F.regexp_replace(domain, r"\.[a-z]+$", ""), _stream(key, F.lit("domain"), domain)), F.lit(".example"))

    def octet(x: Column, i: Column) -> Column:
        number = _number(stream, i * 7 + 1)
        return F.when(attempt > 0, number % 256).when(F.length(x) == 3, 100 + number % 156).when(F.length(x) == 2, 10 + number % 90).otherwise(number % 10).cast("string")

    def group(x: Column, i: Column) -> Column:
        return F.when(x == "", x).otherwise(F.substring(stream, i * 4 + 1, F.when(attempt > 0, 4).otherwise(F.length(x))))

    country = F.regexp_extract(form, COUNTRY, 0)
    return (
        F.when(kind == "email", F.concat(_shaped(F.concat(F.substring_index(form, "@", 1), F.repeat(F.lit("a"), attempt)), stream), F.lit("@"), host))
        .when(kind == "ip", F.array_join(F.transform(F.split(form, r"\."), octet), "."))
        .when(kind == "ipv6", F.array_join(F.transform(F.split(form, ":"), group), ":"))
        .when(kind == "account", _account(form, stream))
        .when(kind == "card", _checked(_shaped(form, stream)))
        .when(kind.isin("phone", "social"), F.concat(country, _shaped(F.concat(F.substring(form, F.length(country) + 1, F.length(form)), F.repeat(F.lit("0"), attempt - 2)), stream)))
        .otherwise(_named(kind, form, stream, attempt))
    )


def _distinct_surrogates(forms: DataFrame, key: str) -> DataFrame:
    """``kind, form, surrogate`` for distinct normal forms, no surrogate twice or itself a form."""
    made = lambda attempt: surrogate(F.col("kind"), F.col("form"), attempt, key)
    now = written(forms.withColumn("attempt", F.lit(0)).withColumn("surrogate", made(F.col("attempt"))), "surrogates")
    while True:
        real = now.select("kind", F.col("form").alias("lower"), F.lit(True).alias("real"))
        place = F.row_number().over(Window.partitionBy("kind", "lower").orderBy("attempt", "form"))
        checked = now.withColumn("lower", F.lower("surrogate")).join(real, ["kind", "lower"], "left").withColumn("again", F.col("real").isNotNull() | (place > 1))
        if not checked.filter("again").limit(1).count():
            return now.select("kind", "form", "surrogate")
        attempt = F.col("attempt") + F.col("again").cast("int")
        now = written(checked.select("kind", "form", attempt.alias("attempt"), F.when(F.col("again"), made(attempt)).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def _cased(name: Column, place: Column) -> Column:
    return F.when(place == F.upper(place), F.upper(name)).otherwise(name)


def _formatted(kind: Column, entity: Column, new: Column) -> Column:
    """The surrogate of an address or number with the letter case and separators of ``entity``."""
    local = F.length(F.substring_index(entity, "@", 1))
    address = F.array_join(F.transform(F.split(new, ""), lambda x, i: F.when((i < local) & F.substring(entity, i + 1, F.lit(1)).rlike("[A-Z]"), F.upper(x)).otherwise(x)), "")
    digits = F.regexp_replace(new, r"\D", "")
    so_far = lambda n: F.length(F.regexp_replace(F.substring(entity, F.lit(1), n), r"\D", ""))
    number = F.array_join(F.transform(F.split(entity, ""), lambda x, i: F.when(x.rlike("[0-9]"), F.substring(digits, so_far(i + 1), F.lit(1))).otherwise(x)), "")
    spaced = F.array_join(F.transform(F.split(entity, ""), lambda x, i: F.when(x == " ", x).otherwise(F.substring(new, F.length(F.replace(F.substring(entity, F.lit(1), i + 1), F.lit(" "))), F.lit(1)))), "")
    return F.when(kind == "email", address).when(kind == "ip", new).when(kind == "ipv6", _cased(new, entity)).when(kind == "account", spaced).otherwise(F.concat(number, F.substring(digits, so_far(F.length(entity)) + 1, F.length(digits))))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate, names`` for the distinct entities of a corpus.

    ``names`` lists the surname and first name of a person in lower case with their surrogates.
    """
    kind = F.coalesce(*(F.when(F.col("entity").rlike(f"^(?:{pattern})$"), name) for name, pattern in KINDS.items()), F.lit("name"))
    entity, lead = F.col("entity"), F.regexp_extract("entity", f"^(?:{LEAD} )+", 0)
    words = F.split(F.substring(entity, F.length(lead) + 1, F.length(entity)), " ")
    capitalized = F.filter(words, lambda x: x.rlike(r"^\p{Lu}"))
    first = F.when(F.size(capitalized) > 1, F.get(capitalized, F.lit(0)))
    # where the title doesn't tell, the ending of the first name or of a Cyrillic surname does
    telling = F.coalesce(first, F.when(entity.rlike(r"\p{IsCyrillic}$"), entity), F.lit(""))
    untold = ~entity.rlike(rf"^(?:{TITLES})\b") & telling.rlike("[aа]$")
    gender = F.when(entity.rlike(rf"\b(?:{FEMALE_TITLES})\b") | untold, " female").otherwise(" male")
    surname = F.concat(F.lit("surname"), F.when(F.element_at(words, -1).rlike(r"\p{IsCyrillic}"), gender).otherwise(""))
    form = F.when(F.col("kind") == "email", F.lower("entity")).when(F.col("kind") == "ip", entity).when(F.col("kind") == "ipv6", F.lower("entity")).when(F.col("kind") == "account", F.replace(entity, F.lit(" "))).when(F.col("kind") == "name", F.lower(F.element_at(words, -1))).otherwise(F.regexp_replace("entity", r"[^+\d]", ""))
    known = entities.select("entity").distinct().withColumn("kind", kind).withColumn("form", form)
    known = known.withColumn("first", F.when(F.col("kind") == "name", F.lower(first)))
    known = written(known.withColumn("first_kind", F.concat(F.lit("first"), gender)).withColumn("kind", F.when(F.col("kind") == "name", surname).otherwise(F.col("kind"))), "entities")
    forms = known.select("kind", "form").union(known.filter("first is not null").select("first_kind", "first")).distinct()
    made = _distinct_surrogates(forms, key)
    firsts = made.select(F.col("kind").alias("first_kind"), F.col("form").alias("first"), F.col("surrogate").alias("new_first"))
    joined = known.join(made, ["kind", "form"]).join(firsts, ["first_kind", "first"], "left")
    renamed = lambda x, i: F.when(i == F.size(words) - 1, _cased(F.col("surrogate"), x)).when(F.lower(x) == F.col("first"), _cased(F.col("new_first"), x)).otherwise(x)
    person = F.concat(lead, F.array_join(F.transform(words, renamed), " "))
    named = F.col("kind").startswith("surname")
    pair = lambda rank, said, new: F.struct(F.lit(rank).alias("rank"), F.col(said).alias("entity"), F.col(new).alias("surrogate"))
    names = F.when(named, F.filter(F.array(pair(1, "form", "surrogate"), pair(2, "first", "new_first")), lambda x: x.entity.isNotNull()))
    return joined.select("entity", F.when(named, person).otherwise(_formatted(F.col("kind"), entity, F.col("surrogate"))).alias("surrogate"), names.alias("names"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of places changed.

    Every row stays. NULL and empty texts stay as they are, with 0 places. Keep ``key``
    secret: with it, surrogates can be traced to guessed entities.
    """
    docs = docs.drop("n_replaced")
    rows = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("_text"))  # no name of a column can clash
    # Texts are matched with their replacements by a hash; each map holds whole entities, so texts that share one are safe.
    # explode_outer, as Spark would search texts a second time to drop those without entities before an explode.
    texts = written(docs.filter(F.col("text").rlike(MAYBE)).select(F.xxhash64("text").alias("_text"), F.explode_outer(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("entity")).filter("entity is not null").distinct(), "entities")
    itself = F.array(F.struct(F.lit(0).alias("rank"), F.col("entity").alias("entity"), F.col("surrogate").alias("surrogate")))
    pairs = texts.join(surrogates(texts, key), "entity").select("_text", F.inline(F.concat(itself, F.coalesce("names", F.slice(itself, 1, 0)))))
    pairs = pairs.groupBy("_text", "entity").agg(F.min(F.struct("rank", "surrogate")).alias("best"))
    maps = pairs.groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("entity", "best.surrogate"))).alias("_map"), F.max(F.col("best.rank") > 0).alias("_named"))
    pattern = F.when(F.col("_named"), F.lit(ANY_OR_WORD)).otherwise(F.lit(ANY))
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    between = F.split("text", pattern, -1)
    replaced = lambda x: F.coalesce(F.element_at("_map", x), _cased(F.element_at("_map", F.lower(x)), x))
    new = F.concat(F.array_join(F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.concat(a, F.coalesce(replaced(b), b))), ""), F.element_at(between, -1))
    joined = rows.join(maps, "_text", "left")
    changed = F.col("_map").isNotNull()
    places = F.size(F.filter(found, lambda x: replaced(x).isNotNull()))
    done = joined.select("row", F.when(changed, new).otherwise(F.col("text")).alias("text"), F.when(changed, places).otherwise(0).alias("n_replaced"))
    return done.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), "n_replaced")


def documents_with_surrogates(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    Without a ``key`` each run makes its own, so that nobody can trace its surrogates; give the
    same secret key to runs that must agree.
    """
    return replace_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(32))
